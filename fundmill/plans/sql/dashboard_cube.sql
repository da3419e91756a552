-- uses: scored_funds, risk_return_labels
WITH funds AS (
    SELECT * REPLACE (
        coalesce(sebi_risk_label, '(none)') AS sebi_risk_label,
        coalesce(fund_size_category, '(none)') AS fund_size_category
    )
    FROM scored_funds JOIN risk_return_labels USING (fund_key)
), cells AS (
    SELECT
        grouping(category, fund_type, sebi_risk_label, fund_size_category)::INT AS rollup_id,
        category, fund_type, sebi_risk_label, fund_size_category,
        count(*) AS fund_count,
        coalesce(fsum(fund_size_cr), 0) AS total_aum_cr,
        favg(composite_return) AS avg_return,
        favg(investment_score) AS avg_score,
        count(*) FILTER (is_top50) AS top50_count
    FROM funds
    GROUP BY CUBE (category, fund_type, sebi_risk_label, fund_size_category)
)
SELECT rollup_id, coalesce(COLUMNS('category|type|label'), '(all)'), COLUMNS('count|total|avg_')
FROM cells
WHERE fund_count > 0
