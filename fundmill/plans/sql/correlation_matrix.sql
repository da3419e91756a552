-- uses: scaled_features
WITH features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (
        SELECT ['returns_1yr', 'returns_3yr', 'returns_5yr', 'sharpe', 'expense_ratio',
                'std_dev', 'beta', 'alpha', 'rari', 'composite_return'] AS names
    )
), measured AS (
    SELECT
        a.feature AS col_a, b.feature AS col_b, count(*) AS pair_count,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM scaled_features AS a JOIN scaled_features AS b USING (fund_key)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY ALL
)
SELECT col_a, col_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT a.feature AS col_a, b.feature AS col_b FROM features AS a JOIN features AS b ON a.place > b.place)
LEFT JOIN measured USING (col_a, col_b)
