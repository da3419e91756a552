-- uses: scaled_features
WITH based AS (
    SELECT
        profile_name, fund_key,
        round_even(round(1e4 * sum(weight * if(is_inverted, 1 - scaled, scaled)) / sum(weight), 7), 0) / 100 AS base
    FROM scaled_features JOIN score_profiles USING (feature)
    WHERE isfinite(weight) AND weight > 0
    GROUP BY profile_name, fund_key
), scores AS (
    SELECT *, if(returns_1yr <= 0, round_even(round(80 * base, 7), 0) / 100, base) AS profile_score
    FROM based JOIN clean_funds USING (fund_key)
)
SELECT
    profile_name,
    row_number() OVER (PARTITION BY profile_name ORDER BY profile_score DESC, fund_key) AS top30_rank,
    fund_key, scheme_name, category, profile_score,
    rank() OVER (PARTITION BY profile_name ORDER BY profile_score DESC) AS rank_by_score
FROM scores
QUALIFY rank_by_score <= 30
