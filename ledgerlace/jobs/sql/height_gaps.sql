-- uses: latest_uploads
SELECT height + 1 AS gap_start, lead(height) OVER (ORDER BY height) - 1 AS gap_end,
       gap_end - height AS n_missing
FROM blocks QUALIFY n_missing > 0
