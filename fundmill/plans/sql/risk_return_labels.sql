-- uses: clean_funds
WITH levels(risk_level, full_name, short_name, prefix) AS (
    VALUES
        (1, 'Low Risk', 'Low Risk', 'Low Risk'),
        (2, 'Low to Moderate Risk', 'Low-Mod Risk', '🟢 Low Risk'),
        (3, 'Moderate Risk', 'Moderate Risk', 'Moderate Risk'),
        (4, 'Moderately High Risk', 'Mod-High Risk', '🟠 Moderately High Risk'),
        (5, 'High Risk', 'High Risk', 'High Risk'),
        (6, 'Very High Risk', 'Very High Risk', '🔴 Very High Risk')
)
SELECT
    fund_key,
    full_name AS sebi_risk_label,
    CASE
        WHEN composite_return >= quantile_cont(composite_return, 0.66e0) OVER () - 1e-9 THEN 'High Return'
        WHEN composite_return >= quantile_cont(composite_return, 0.33e0) OVER () - 1e-9 THEN 'Moderate Return'
        WHEN composite_return IS NOT NULL THEN 'Low Return'
    END AS return_tier,
    return_tier || ' / ' || full_name AS accurate_risk_label,
    return_tier || ' / ' || short_name AS risk_label_clean,
    prefix || ' — ' || return_tier AS display_risk_label
FROM clean_funds LEFT JOIN levels USING (risk_level)
