SELECT *
FROM (
    VALUES ('returns_3yr', 0.30e0), ('composite_return', 0.20e0), ('expense_ratio', 0.20e0),
           ('sharpe', 0.15e0), ('alpha', 0.10e0), ('rari', 0.05e0)
) AS weights(feature, weight)
