-- uses: clean_funds
SELECT row_number() OVER (ORDER BY count(*) DESC, amc_name) AS position, amc_name, count(*) AS fund_count
FROM clean_funds
GROUP BY amc_name
QUALIFY position <= 15
