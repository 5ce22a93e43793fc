-- uses: sought
SELECT min(component) AS component FROM sought
