-- uses: scaled_features, score_weights
SELECT
    fund_key,
    sum(100 * weight * scaled) FILTER (feature = 'returns_3yr') AS returns_3yr_points,
    sum(100 * weight * scaled) FILTER (feature = 'composite_return') AS composite_return_points,
    sum(100 * weight * (1 - scaled)) FILTER (feature = 'expense_ratio') AS expense_ratio_points,
    sum(100 * weight * scaled) FILTER (feature = 'sharpe') AS sharpe_points,
    sum(100 * weight * scaled) FILTER (feature = 'alpha') AS alpha_points,
    sum(100 * weight * scaled) FILTER (feature = 'rari') AS rari_points,
    count(*) FILTER (abs(x - clamped) > 1e-9)::INT AS clamped_count
FROM scaled_features JOIN score_weights USING (feature)
GROUP BY fund_key
