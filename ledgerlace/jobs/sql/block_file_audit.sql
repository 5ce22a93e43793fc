-- uses: latest_uploads
SELECT f.delivery_id, file_name,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN u.delivery_id IS NULL THEN 'malformed'
            WHEN height IS NULL THEN 'no_height'
            WHEN f.delivery_id IN (SELECT delivery_id FROM blocks) THEN 'current'
            ELSE 'superseded' END AS status,
       height
FROM block_files f LEFT JOIN fitting_uploads u ON u.delivery_id = f.delivery_id
