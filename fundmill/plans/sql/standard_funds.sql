SELECT
    fund_key, scheme_name, amc_name, category, sub_category, fund_type, fund_manager,
    risk::DOUBLE AS risk_level,
    COLUMNS('^(rating|min_.*|fund_age_yr)$')::DOUBLE,
    sortino, alpha, sd AS std_dev, beta, sharpe,
    if(isfinite(COLUMNS('expense|size|returns')), COLUMNS('expense|size|returns'), NULL)
FROM funds_raw
