-- uses: category_aum
SELECT
    count(*) AS row_count,
    count(DISTINCT category) AS category_count,
    avg(total_aum_cr) AS mean_aum,
    stddev_samp(total_aum_cr) AS std_aum,
    min(total_aum_cr) AS min_aum,
    quantile_cont(total_aum_cr, 0.25) AS q1_aum,
    median(total_aum_cr) AS median_aum,
    quantile_cont(total_aum_cr, 0.75) AS q3_aum,
    max(total_aum_cr) AS max_aum
FROM category_aum
