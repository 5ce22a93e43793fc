-- uses: owners
SELECT a.src AS owner_a, b.src AS owner_b, c.src AS owner_c,
       least(a.value_sat, b.value_sat, c.value_sat) AS min_sat
FROM flows a JOIN flows b ON b.src = a.dst JOIN flows c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
