-- uses: scored_funds
SELECT
    row_number() OVER (ORDER BY investment_score DESC, fund_key) AS rank,
    fund_key, scheme_name, amc_name, category, sub_category, fund_type, risk_level, rating, fund_manager,
    returns_1yr, returns_3yr, returns_5yr, composite_return, net_return, expense_ratio, sharpe, alpha, beta,
    std_dev, rari, fund_size_cr, fund_size_category, min_sip, min_lumpsum, investment_score, return_consistency
FROM scored_funds
QUALIFY rank <= 50
