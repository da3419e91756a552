-- uses: distinct_updates, text_rules
SELECT
    received_day, column_name,
    count(*) AS update_count,
    count(*) - count(cell) AS missing_count,
    count(cell) FILTER (
        column_name IN ('sortino', 'alpha', 'std_dev', 'beta', 'sharpe')
        AND NOT (regexp_full_match(cell, number_pattern) AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false))
    ) AS junk_count,
    100 * missing_count / update_count AS missing_pct
FROM text_rules, (
    SELECT
        make_timestamp(epoch_us(received_at))::DATE AS received_day,
        risk::VARCHAR AS risk_level,
        sd AS std_dev,
        COLUMNS(* EXCLUDE (update_id, fund_key, as_of, received_at, is_closed, risk, sd))::VARCHAR
    FROM distinct_updates
    WHERE NOT is_closed
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE received_day)))
GROUP BY received_day, column_name
