SELECT unnest([
    'scheme_name', 'amc_name', 'category', 'sub_category', 'fund_type', 'fund_manager', 'risk_level',
    'rating', 'min_sip', 'min_lumpsum', 'expense_ratio', 'fund_size_cr', 'fund_age_yr', 'sortino',
    'alpha', 'std_dev', 'beta', 'sharpe', 'returns_1yr', 'returns_3yr', 'returns_5yr'
]) AS column_name
