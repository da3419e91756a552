-- uses: scaled_features
SELECT *
FROM (SELECT fund_key, feature, clamped FROM scaled_features) PIVOT (
    first(clamped) FOR feature IN (
        'composite_return', 'sharpe', 'std_dev', 'beta', 'alpha', 'expense_ratio', 'rari', 'net_return',
        'returns_1yr', 'returns_3yr', 'returns_5yr'
    )
)
