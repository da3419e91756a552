-- uses: update_features
WITH based AS (
    SELECT
        update_id, fund_key, as_of, category, composite_return, rari,
        bool_or(numbers['returns_1yr'] <= 0) AS is_penalised,
        round_even(round(1e4 * sum(weight * if(feature = 'expense_ratio', 1 - share, share)), 7), 0) / 100 AS base
    FROM update_features
    GROUP BY update_id, fund_key, as_of, category, composite_return, rari
)
SELECT
    * EXCLUDE (is_penalised, base),
    if(is_penalised, round_even(round(80 * base, 7), 0) / 100, base) AS investment_score
FROM based
