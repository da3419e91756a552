-- uses: valid_updates
SELECT
    fund_key, update_id, as_of, scheme_name, amc_name, category, sub_category, fund_type, fund_manager,
    risk, rating, min_sip, min_lumpsum,
    if(isfinite(COLUMNS('expense|size')), COLUMNS('expense|size'), NULL),
    fund_age_yr, sortino, alpha, sd, beta, sharpe,
    if(isfinite(COLUMNS('returns')), COLUMNS('returns'), NULL)
FROM (
    FROM valid_updates WHERE age = 1 AND NOT is_closed
    UNION ALL BY NAME
    FROM funds_raw ANTI JOIN valid_updates USING (fund_key)
)
