-- uses: monthly_scores, rank_funds
WITH merged AS (
    SELECT fund_key, score, rank() OVER (ORDER BY score DESC) AS new_rank
    FROM monthly_scores
    WHERE NOT isfinite(list_month)
)
SELECT
    fund_key,
    investment_score AS old_score, score AS new_score,
    rank_by_score AS old_rank, new_rank,
    old_rank - new_rank AS rank_gain,
    CASE
        WHEN old_rank <= 50 AND new_rank <= 50 THEN 'stayed'
        WHEN new_rank <= 50 THEN 'entered'
        WHEN old_rank <= 50 THEN 'left'
        ELSE 'outside'
    END AS top50_change
FROM rank_funds FULL JOIN merged USING (fund_key)
