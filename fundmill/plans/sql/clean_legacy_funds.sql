-- uses: text_rules
WITH standard AS (
    SELECT
        fund_key, scheme_name, amc_name, category, risk AS risk_level, remarks, sd AS std_dev, beta, returns_1yr,
        rating::DOUBLE AS rating,
        if(isfinite(COLUMNS('expense|size|3yr|load')), COLUMNS('expense|size|3yr|load'), NULL)
    FROM funds_legacy
), texts AS (
    SELECT
        COLUMNS('key|rating|expense|size|3yr|load'),
        coalesce(
            COLUMNS('name|category|risk|remarks|std_dev|beta|1yr'),
            mode(
                COLUMNS('name|category|risk|remarks|std_dev|beta|1yr')
                ORDER BY COLUMNS('name|category|risk|remarks|std_dev|beta|1yr')
            ) OVER (),
            'Unknown'
        )
    FROM standard
    WHERE returns_1yr IS NOT NULL OR returns_3yr IS NOT NULL
), parsed AS (
    SELECT
        texts.* EXCLUDE (std_dev, beta, returns_1yr),
        CASE
            WHEN regexp_full_match(COLUMNS('std_dev|beta|1yr'), number_pattern)
                AND isfinite(try_cast(COLUMNS('std_dev|beta|1yr') AS DOUBLE))
            THEN try_cast(COLUMNS('std_dev|beta|1yr') AS DOUBLE)
        END
    FROM texts, text_rules
), filled AS (
    SELECT
        COLUMNS('key|name|category|risk|remarks'),
        coalesce(
            COLUMNS('rating|expense|size|std_dev|beta|returns|load'),
            median(COLUMNS('rating|expense|size|std_dev|beta|returns|load')) OVER ()
        )
    FROM parsed
), blended AS (
    SELECT
        *,
        (0.20e0 / 0.55e0) * returns_1yr + (0.35e0 / 0.55e0) * returns_3yr AS composite_return,
        list_stddev_samp([returns_1yr, returns_3yr]) AS spread
    FROM filled
)
SELECT
    fund_key, scheme_name, amc_name, category, risk_level,
    if(rating IS NULL, NULL, least(greatest(rating, 0), 5)) AS rating,
    expense_ratio, fund_size_cr, std_dev, beta, returns_1yr, returns_3yr, exit_load, remarks,
    coalesce((composite_return - 6.5) / nullif(std_dev, 0), 0) AS sharpe,
    composite_return,
    coalesce(composite_return / nullif(std_dev, 0), 0) AS rari,
    composite_return - expense_ratio AS net_return,
    CASE
        WHEN fund_size_cr > 20000 THEN 'Giant (>20K Cr)'
        WHEN fund_size_cr > 5000 THEN 'Large (5K–20K Cr)'
        WHEN fund_size_cr > 500 THEN 'Mid (500–5K Cr)'
        WHEN fund_size_cr > 0 THEN 'Small (<500 Cr)'
    END AS fund_size_category,
    max(spread) OVER () - spread AS return_consistency
FROM blended
