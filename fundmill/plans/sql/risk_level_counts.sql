-- uses: clean_funds
SELECT risk_level, count(*) AS fund_count, row_number() OVER (ORDER BY fund_count DESC, risk_level) AS position
FROM clean_funds
WHERE risk_level IS NOT NULL
GROUP BY risk_level
