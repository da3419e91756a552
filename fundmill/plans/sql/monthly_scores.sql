-- uses: valid_updates, text_rules, score_weights
WITH months AS (
    SELECT DISTINCT month_start AS list_month FROM valid_updates UNION ALL SELECT 'infinity'::DATE
), lists AS (
    SELECT
        list_month, fund_key, scheme_name, alpha, sd, sharpe,
        if(isfinite(COLUMNS('expense|returns')), COLUMNS('expense|returns'), NULL)
    FROM months
    JOIN (FROM valid_updates UNION ALL BY NAME FROM funds_raw) ON month_start IS NULL OR month_start <= list_month
    QUALIFY row_number() OVER (PARTITION BY list_month, fund_key ORDER BY age NULLS LAST) = 1 AND is_closed IS NOT TRUE
), texts AS (
    SELECT
        COLUMNS('month|key|expense|returns'),
        coalesce(
            COLUMNS('name|alpha|sd|sharpe'),
            mode(COLUMNS('name|alpha|sd|sharpe') ORDER BY COLUMNS('name|alpha|sd|sharpe'))
                OVER (PARTITION BY list_month),
            'Unknown'
        )
    FROM lists
    WHERE coalesce(returns_1yr, returns_3yr, returns_5yr) IS NOT NULL
), parsed AS (
    SELECT
        texts.* EXCLUDE (alpha, sd, sharpe),
        CASE
            WHEN regexp_full_match(COLUMNS('alpha|sd|sharpe'), number_pattern)
                AND isfinite(try_cast(COLUMNS('alpha|sd|sharpe') AS DOUBLE))
            THEN try_cast(COLUMNS('alpha|sd|sharpe') AS DOUBLE)
        END
    FROM texts, text_rules
), filled AS (
    SELECT
        COLUMNS('month|key|name'),
        coalesce(
            COLUMNS('alpha|sd|sharpe|expense|returns'),
            median(COLUMNS('alpha|sd|sharpe|expense|returns')) OVER (PARTITION BY list_month)
        )
    FROM parsed
), featured AS (
    SELECT
        *,
        0.20e0 * returns_1yr + 0.35e0 * returns_3yr + 0.45e0 * returns_5yr AS composite_return,
        if(isfinite(composite_return / sd), composite_return / sd, 0) AS rari
    FROM filled
), shares AS (
    SELECT
        *,
        quantile_cont(x, 0.01e0) OVER (PARTITION BY list_month, feature) AS low,
        quantile_cont(x, 0.99e0) OVER (PARTITION BY list_month, feature) - low AS span,
        if(span >= 1e-9, least(greatest((x - low) / span, 0), 1), 0) AS share
    FROM featured
    UNPIVOT INCLUDE NULLS (x FOR feature IN (returns_3yr, composite_return, expense_ratio, sharpe, alpha, rari))
)
SELECT
    list_month, fund_key, scheme_name,
    round_even(round(1e4 * sum(weight * if(feature = 'expense_ratio', 1 - share, share)), 7), 0) / 100 AS base,
    if(returns_1yr <= 0, round_even(round(80 * base, 7), 0) / 100, base) AS score
FROM shares JOIN score_weights USING (feature)
GROUP BY list_month, fund_key, scheme_name, returns_1yr
