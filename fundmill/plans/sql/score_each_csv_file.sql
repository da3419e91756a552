-- uses: csv_filled_cells, score_weights
WITH records AS (
    SELECT
        file_name, line_no,
        sum(x * share) / sum(share) AS composite_return,
        map(list(column_name), list(x)) AS numbers
    FROM csv_filled_cells
    LEFT JOIN (
        VALUES ('returns_1yr', 0.20e0), ('returns_3yr', 0.35e0), ('returns_5yr', 0.45e0)
    ) AS horizons(column_name, share) USING (column_name)
    WHERE NOT is_pooled AND x IS NOT NULL
    GROUP BY file_name, line_no
    HAVING count(share) > 0
), features AS (
    SELECT
        *,
        if(numbers['std_dev'] = 0, 0, (composite_return - 6.5) / numbers['std_dev']) AS derived_sharpe,
        coalesce(numbers['sharpe'], derived_sharpe) AS sharpe,
        CASE feature
            WHEN 'composite_return' THEN composite_return
            WHEN 'sharpe' THEN sharpe
            WHEN 'rari' THEN if(numbers['std_dev'] = 0, 0, composite_return / numbers['std_dev'])
            ELSE numbers[feature]
        END AS x
    FROM records, score_weights
), shares AS (
    SELECT
        *,
        quantile_cont(x, 0.01e0) OVER (PARTITION BY file_name, feature) AS low,
        quantile_cont(x, 0.99e0) OVER (PARTITION BY file_name, feature) - low AS span,
        if(span >= 1e-9, least(greatest((x - low) / span, 0), 1), 0) AS share
    FROM features
    WHERE x IS NOT NULL
), based AS (
    SELECT
        file_name, line_no, composite_return, sharpe,
        count(*)::INT AS feature_count,
        bool_or(numbers['returns_1yr'] <= 0) AS is_penalised,
        round_even(round(1e4 * sum(weight * if(feature = 'expense_ratio', 1 - share, share)) / sum(weight), 7), 0) / 100
            AS base
    FROM shares
    GROUP BY file_name, line_no, composite_return, sharpe
)
SELECT
    * EXCLUDE (is_penalised, base),
    if(is_penalised, round_even(round(80 * base, 7), 0) / 100, base) AS investment_score,
    rank() OVER (PARTITION BY file_name ORDER BY investment_score DESC) AS rank_in_file
FROM based
