-- uses: joint
SELECT * FROM joint
