-- uses: scored_funds
SELECT
    count(*) AS fund_count,
    avg(investment_score) AS mean_score,
    median(investment_score) AS median_score,
    min(investment_score) AS min_score,
    max(investment_score) AS max_score,
    count(*) FILTER (returns_1yr <= 0) AS penalised_count
FROM scored_funds
