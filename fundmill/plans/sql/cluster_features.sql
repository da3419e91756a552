-- uses: scaled_features
WITH standardised AS (
    SELECT
        fund_key, feature,
        if(high - low >= 1e-9, (clamped - avg(clamped) OVER whole) / stddev_pop(clamped) OVER whole, 0) AS z
    FROM scaled_features
    WINDOW whole AS (PARTITION BY feature)
)
SELECT fund_key, COLUMNS(* EXCLUDE fund_key) AS "z_\0"
FROM standardised PIVOT (
    first(z) FOR feature IN (
        'composite_return', 'sharpe', 'std_dev', 'beta', 'alpha', 'expense_ratio', 'rari', 'net_return',
        'returns_1yr', 'returns_3yr', 'returns_5yr'
    )
)
