-- uses: return_histogram, risk_level_counts, top_amcs_by_count, expense_return_trend, sharpe_box_stats, size_share
SELECT 'correlation_matrix' AS dataset, 45::BIGINT AS row_count, 4 AS column_count, NULL::BIGINT AS fund_total
UNION ALL SELECT 'expense_return_trend', count(*), 5, NULL FROM expense_return_trend
UNION ALL SELECT 'return_histogram', count(*), 6, coalesce(sum(fund_count), 0)::BIGINT FROM return_histogram
UNION ALL SELECT 'risk_level_counts', count(*), 3, coalesce(sum(fund_count), 0)::BIGINT FROM risk_level_counts
UNION ALL SELECT 'top_amcs_by_count', count(*), 3, coalesce(sum(fund_count), 0)::BIGINT FROM top_amcs_by_count
UNION ALL SELECT 'sharpe_box_stats', count(*), 9, coalesce(sum(fund_count), 0)::BIGINT FROM sharpe_box_stats
UNION ALL SELECT 'size_share', count(*), 4, coalesce(sum(fund_count), 0)::BIGINT FROM size_share
