-- uses: clean_funds
WITH line AS (
    SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS low, max(x) AS high
    FROM (
        SELECT least(greatest(expense_ratio, 0), 5) AS x, composite_return AS y
        FROM clean_funds
        WHERE net_return IS NOT NULL
    )
)
SELECT
    n::INT AS point_no,
    low + (high - low) * (n - 1) / 199 AS expense_ratio,
    intercept + slope * expense_ratio AS fitted_return,
    slope, intercept
FROM line, generate_series(1, 200) AS numbers(n)
WHERE low < high
