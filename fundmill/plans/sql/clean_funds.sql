-- uses: filled_cells
WITH records AS (
    SELECT
        fund_key,
        map(list(column_name), list(filled)) AS texts,
        map(list(column_name), list(coalesce(number, number_fill))) AS numbers
    FROM filled_cells
    GROUP BY fund_key
), funds AS (
    SELECT
        fund_key,
        texts['scheme_name'] AS scheme_name,
        texts['amc_name'] AS amc_name,
        texts['category'] AS category,
        texts['sub_category'] AS sub_category,
        texts['fund_type'] AS fund_type,
        texts['fund_manager'] AS fund_manager,
        numbers['risk_level'] AS risk_level,
        if(numbers['rating'] IS NULL, NULL, least(greatest(numbers['rating'], 0), 5)) AS rating,
        numbers['min_sip'] AS min_sip,
        numbers['min_lumpsum'] AS min_lumpsum,
        numbers['expense_ratio'] AS expense_ratio,
        numbers['fund_size_cr'] AS fund_size_cr,
        numbers['fund_age_yr'] AS fund_age_yr,
        numbers['sortino'] AS sortino,
        numbers['alpha'] AS alpha,
        numbers['std_dev'] AS std_dev,
        numbers['beta'] AS beta,
        numbers['sharpe'] AS sharpe,
        numbers['returns_1yr'] AS returns_1yr,
        numbers['returns_3yr'] AS returns_3yr,
        numbers['returns_5yr'] AS returns_5yr,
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
    FROM records
)
SELECT * EXCLUDE spread, max(spread) OVER () - spread AS return_consistency FROM funds
