-- uses: uploads
blocks AS (SELECT * FROM good_uploads)
