-- uses: score_legacy_funds
WITH sizes AS (
    SELECT
        count(*) AS funds,
        count(*) FILTER (is_top50) AS leaders,
        count(DISTINCT category) AS categories,
        count(DISTINCT amc_name) AS houses,
        (
            SELECT coalesce(sum(members), 0)::BIGINT
            FROM (
                SELECT count(*) AS members FROM clean_legacy_funds
                GROUP BY amc_name ORDER BY round(sum(fund_size_cr), 3) DESC, amc_name LIMIT 20
            )
        ) AS in_largest_houses
    FROM score_legacy_funds JOIN clean_legacy_funds USING (fund_key)
)
SELECT marts.*
FROM sizes, LATERAL (
    VALUES
        ('fact_funds', true, funds, 23, funds),
        ('agg_top50', true, leaders, 24, leaders),
        ('dim_category', true, categories, 10, funds),
        ('dim_amc', true, houses, 8, funds),
        ('agg_category_returns', true, 2 * categories, 4, 2 * categories),
        ('agg_amc_performance', true, least(houses, 20), 5, in_largest_houses),
        ('agg_risk_cluster', false, NULL, NULL, NULL),
        ('agg_sip_lumpsum', false, NULL, NULL, NULL),
        ('agg_fund_type_volume', false, NULL, NULL, NULL)
) AS marts(table_name, is_written, row_count, column_count, fund_total)
