-- uses: csv_cells
SELECT *
FROM (
    FROM (SELECT file_name, line_no, column_name, cell FROM csv_cells) PIVOT (
        first(cell) FOR column_name IN (
            'scheme_name', 'amc_name', 'category', 'sub_category', 'fund_type', 'fund_manager'
        )
    )
)
JOIN (
    FROM (SELECT file_name, line_no, column_name, number FROM csv_cells) PIVOT (
        first(number) FOR column_name IN (
            'risk_level', 'rating', 'min_sip', 'min_lumpsum', 'expense_ratio', 'fund_size_cr', 'fund_age_yr',
            'sortino', 'alpha', 'std_dev', 'beta', 'sharpe', 'returns_1yr', 'returns_3yr', 'returns_5yr'
        )
    )
) USING (file_name, line_no)
JOIN (
    SELECT file_name, line_no, (count(cell) - count(number))::INT AS unparsed_count
    FROM csv_cells
    WHERE is_figure
    GROUP BY ALL
) USING (file_name, line_no)
