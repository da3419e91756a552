-- uses: clean_funds
SELECT
    fund_key, feature, x,
    quantile_cont(x, 0.01e0) OVER (PARTITION BY feature) AS low,
    quantile_cont(x, 0.99e0) OVER (PARTITION BY feature) AS high,
    least(greatest(x, low), high) AS clamped,
    if(high - low >= 1e-9, (clamped - low) / (high - low), 0) AS scaled
FROM clean_funds UNPIVOT INCLUDE NULLS (
    x FOR feature IN (
        composite_return, sharpe, std_dev, beta, alpha, expense_ratio, rari, net_return,
        returns_1yr, returns_3yr, returns_5yr
    )
)
