-- uses: scored_funds
WITH based AS (
    SELECT
        omitted_feature, fund_key,
        sum(weight * if(feature = 'expense_ratio', 1 - scaled, scaled)) / sum(weight) AS share,
        round_even(round(1e4 * share, 7), 0) / 100 AS base
    FROM scaled_features
    JOIN score_weights USING (feature)
    JOIN (SELECT feature AS omitted_feature FROM score_weights) ON feature != omitted_feature
    GROUP BY omitted_feature, fund_key
), variants AS (
    SELECT
        *,
        if(returns_1yr <= 0, round_even(round(80 * base, 7), 0) / 100, base) AS score,
        rank() OVER (PARTITION BY omitted_feature ORDER BY score DESC) AS place
    FROM based JOIN scored_funds USING (fund_key)
)
SELECT
    omitted_feature,
    avg(abs(score - investment_score)) AS mean_score_change,
    max(abs(score - investment_score)) AS max_score_change,
    count(*) FILTER (is_top50) AS top50_count,
    count(*) FILTER (is_top50 AND place <= 50) AS top50_kept
FROM variants
GROUP BY omitted_feature
