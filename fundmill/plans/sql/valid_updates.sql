-- uses: distinct_updates
SELECT
    *,
    date_trunc('month', make_timestamp(epoch_us(as_of)))::DATE AS month_start,
    row_number() OVER (PARTITION BY fund_key ORDER BY as_of DESC, update_id DESC) AS age
FROM distinct_updates
WHERE fund_key IS NOT NULL AND as_of IS NOT NULL
