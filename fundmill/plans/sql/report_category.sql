-- uses: category_means
SELECT row_number() OVER (ORDER BY avg_3yr_return DESC NULLS LAST, category) AS position, * EXCLUDE avg_std_dev
FROM (SELECT category, fund_count, round_even(round(COLUMNS('avg_') * 100, 7), 0) / 100 FROM category_means)
