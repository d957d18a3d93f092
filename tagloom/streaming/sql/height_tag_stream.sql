-- uses: height_tag_daily
SELECT * FROM height_tag_daily WHERE method <> 'size'
