-- uses: ingest_fund_csv
SELECT * FROM ingest_fund_csv
