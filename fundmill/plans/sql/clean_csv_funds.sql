-- uses: csv_filled_cells
WITH texts AS (
    FROM (SELECT file_name, line_no, column_name, filled FROM csv_filled_cells WHERE is_pooled) PIVOT (
        first(filled) FOR column_name IN (
            'scheme_name', 'amc_name', 'category', 'sub_category', 'fund_type', 'fund_manager'
        )
    )
), figures AS (
    FROM (SELECT file_name, line_no, column_name, x FROM csv_filled_cells WHERE is_pooled) PIVOT (
        first(x) FOR column_name IN (
            'risk_level', 'rating', 'min_sip', 'min_lumpsum', 'expense_ratio', 'fund_size_cr', 'fund_age_yr',
            'sortino', 'alpha', 'std_dev', 'beta', 'sharpe', 'returns_1yr', 'returns_3yr', 'returns_5yr'
        )
    )
), funds AS (
    SELECT
        * REPLACE (if(rating IS NULL, NULL, least(greatest(rating, 0), 5)) AS rating),
        0.20e0 * returns_1yr + 0.35e0 * returns_3yr + 0.45e0 * returns_5yr AS composite_return,
        if(isfinite(composite_return / std_dev), composite_return / std_dev, 0) AS rari,
        composite_return - expense_ratio AS net_return,
        CASE
            WHEN fund_size_cr > 20000 THEN 'Giant (>20K Cr)'
            WHEN fund_size_cr > 5000 THEN 'Large (5K–20K Cr)'
            WHEN fund_size_cr > 500 THEN 'Mid (500–5K Cr)'
            WHEN fund_size_cr > 0 THEN 'Small (<500 Cr)'
        END AS fund_size_category,
        list_stddev_samp([returns_1yr, returns_3yr, returns_5yr]) AS spread
    FROM texts JOIN figures USING (file_name, line_no)
)
SELECT * EXCLUDE spread, max(spread) OVER () - spread AS return_consistency FROM funds
