-- uses: amc_means
SELECT
    row_number() OVER (ORDER BY total_aum_cr DESC, amc_name) AS position,
    amc_name, fund_count, total_aum_cr, COLUMNS('avg_'), top50_count
FROM (SELECT amc_name, COLUMNS('_count'), round_even(round(COLUMNS('avg_|total_') * 100, 7), 0) / 100 FROM amc_means)
QUALIFY position <= 20
