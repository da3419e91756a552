-- uses: scored_funds
SELECT
    fund_key, amc_name, investment_score,
    rank() OVER downwards AS rank_in_amc,
    count(*) OVER (PARTITION BY amc_name) AS amc_fund_count,
    coalesce(sum(fund_size_cr) OVER downwards, 0) AS aum_at_or_above_cr
FROM scored_funds
WINDOW downwards AS (PARTITION BY amc_name ORDER BY investment_score DESC)
