-- uses: dim_amc, dim_category
SELECT
    fund_id, scheme_name, amc_name, category, investment_score,
    amc_id, COLUMNS(dim_amc.* EXCLUDE (amc_name, amc_id)) AS "amc_\0",
    category_id, COLUMNS(dim_category.* EXCLUDE (category, category_id)) AS "category_\0"
FROM scored_funds JOIN dim_amc USING (amc_name) JOIN dim_category USING (category)
