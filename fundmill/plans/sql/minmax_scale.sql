-- uses: scaled_features
SELECT * REPLACE (1 - expense_ratio AS expense_ratio)
FROM (SELECT fund_key, feature, scaled FROM scaled_features) PIVOT (
    first(scaled) FOR feature IN ('returns_3yr', 'composite_return', 'expense_ratio', 'sharpe', 'alpha', 'rari')
)
