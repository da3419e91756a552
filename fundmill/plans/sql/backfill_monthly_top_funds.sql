-- uses: monthly_scores
SELECT
    list_month AS month_start,
    row_number() OVER (PARTITION BY list_month ORDER BY score DESC, fund_key) AS rank,
    fund_key, scheme_name, score AS investment_score,
    count(*) OVER (PARTITION BY list_month) AS fund_count
FROM monthly_scores
WHERE isfinite(list_month)
QUALIFY rank <= 50
