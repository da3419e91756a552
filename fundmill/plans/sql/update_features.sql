-- uses: valid_updates, imputation_audit, scaled_features, score_weights
WITH cells AS (
    SELECT *
    FROM (
        SELECT
            update_id, fund_key, as_of, sd AS std_dev,
            COLUMNS('^category|alpha|beta|sharpe|expense|returns')::VARCHAR
        FROM valid_updates
        WHERE NOT is_closed AND coalesce(returns_1yr, returns_3yr, returns_5yr) IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (update_id, fund_key, as_of))))
), parsed AS (
    SELECT
        update_id, fund_key, as_of, column_name,
        coalesce(cell, text_fill) AS filled,
        if(regexp_full_match(filled, number_pattern), try_cast(filled AS DOUBLE), NULL) AS spelled,
        if(isfinite(spelled), spelled, number_fill) AS number
    FROM cells JOIN imputation_audit USING (column_name), text_rules
), records AS (
    SELECT
        update_id, fund_key, as_of,
        min(filled) FILTER (column_name = 'category') AS category,
        map(list(column_name), list(number)) AS numbers
    FROM parsed
    GROUP BY ALL
)
SELECT
    *,
    0.20e0 * numbers['returns_1yr'] + 0.35e0 * numbers['returns_3yr'] + 0.45e0 * numbers['returns_5yr']
        AS composite_return,
    if(isfinite(composite_return / numbers['std_dev']), composite_return / numbers['std_dev'], 0) AS rari,
    CASE feature WHEN 'composite_return' THEN composite_return WHEN 'rari' THEN rari ELSE numbers[feature] END AS x,
    if(high - low >= 1e-9, least(greatest((x - low) / (high - low), 0), 1), 0) AS share
FROM records, (score_weights LEFT JOIN (SELECT DISTINCT feature, low, high FROM scaled_features) USING (feature))
