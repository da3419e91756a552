-- uses: scored_funds
WITH peers AS (
    SELECT
        fund_key, feature, weight,
        quantile_cont(x, 0.01e0) OVER (PARTITION BY feature, sub_category) AS peer_low,
        quantile_cont(x, 0.99e0) OVER (PARTITION BY feature, sub_category) - peer_low AS span,
        if(span >= 1e-9, least(greatest((x - peer_low) / span, 0), 1), 0) AS share
    FROM scaled_features JOIN score_weights USING (feature) JOIN clean_funds USING (fund_key)
), based AS (
    SELECT
        fund_key,
        round_even(round(1e4 * sum(weight * if(feature = 'expense_ratio', 1 - share, share)), 7), 0) / 100 AS base
    FROM peers
    GROUP BY fund_key
)
SELECT
    fund_key, sub_category,
    count(*) OVER (PARTITION BY sub_category) AS peer_count,
    if(returns_1yr <= 0, round_even(round(80 * base, 7), 0) / 100, base) AS peer_score,
    rank() OVER (PARTITION BY sub_category ORDER BY peer_score DESC) AS peer_rank,
    investment_score
FROM scored_funds JOIN based USING (fund_key)
