-- uses: valid_updates
SELECT
    fund_key, update_id, as_of, is_closed,
    if(is_closed, NULL, COLUMNS('name|^category|expense|size|returns')),
    count(*) OVER (PARTITION BY fund_key) AS update_count,
    min(as_of) OVER (PARTITION BY fund_key) AS first_as_of
FROM valid_updates
QUALIFY age = 1
