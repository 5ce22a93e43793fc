-- uses: chain
SELECT height, hash, time, max(height) OVER () - height AS depth
FROM blocks QUALIFY height >= 0 AND depth >= 6
