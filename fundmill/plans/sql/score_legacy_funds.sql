-- uses: clean_legacy_funds, score_weights
WITH shares AS (
    SELECT
        fund_key, feature,
        quantile_cont(x, 0.01e0) OVER (PARTITION BY feature) AS low,
        quantile_cont(x, 0.99e0) OVER (PARTITION BY feature) - low AS span,
        if(span >= 1e-9, least(greatest((x - low) / span, 0), 1), 0) AS share
    FROM clean_legacy_funds
    UNPIVOT INCLUDE NULLS (x FOR feature IN (returns_3yr, composite_return, expense_ratio, sharpe, rari))
), based AS (
    SELECT
        fund_key,
        round_even(round(1e4 * sum(weight / 0.9 * if(feature = 'expense_ratio', 1 - share, share)), 7), 0) / 100 AS base
    FROM shares JOIN score_weights USING (feature)
    GROUP BY fund_key
)
SELECT
    fund_key,
    if(returns_1yr <= 0, round_even(round(80 * base, 7), 0) / 100, base) AS investment_score,
    coalesce(returns_1yr > 0, false) AS positive_1yr,
    rank() OVER (ORDER BY investment_score DESC) AS rank_by_score,
    rank_by_score <= 50 AS is_top50
FROM based JOIN clean_legacy_funds USING (fund_key)
