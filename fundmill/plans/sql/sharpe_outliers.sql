-- uses: sharpe_fences
SELECT fund_key, scheme_name, category, sharpe, clamped_sharpe, side FROM sharpe_fences WHERE side IS NOT NULL
