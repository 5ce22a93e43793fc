-- uses: owners
SELECT * FROM flows
