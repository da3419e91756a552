-- uses: score_components
SELECT
    fund_key,
    round_even(round(100 * list_sum([*COLUMNS('_points')]), 7), 0) / 100 AS base_score,
    coalesce(returns_1yr > 0, false) AS positive_1yr,
    if(returns_1yr <= 0, round_even(round(80 * base_score, 7), 0) / 100, base_score) AS investment_score
FROM score_components JOIN clean_funds USING (fund_key)
