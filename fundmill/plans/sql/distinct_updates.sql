SELECT DISTINCT * REPLACE (
    coalesce(is_closed, false) AS is_closed,
    if(isfinite(expense_ratio), expense_ratio, NULL) AS expense_ratio,
    if(isfinite(fund_size_cr), fund_size_cr, NULL) AS fund_size_cr,
    if(isfinite(returns_1yr), returns_1yr, NULL) AS returns_1yr,
    if(isfinite(returns_3yr), returns_3yr, NULL) AS returns_3yr,
    if(isfinite(returns_5yr), returns_5yr, NULL) AS returns_5yr
)
FROM fund_updates
