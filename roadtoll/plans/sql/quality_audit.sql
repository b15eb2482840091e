-- The headline figures of an audit.
-- uses: warehouse_table_summary time_validity fact_monthly
SELECT 'null_cells' AS metric, table_name AS subject, null_cells AS amount, null_cell_pct AS pct
FROM warehouse_table_summary
WHERE table_name <> 'dim_population'
UNION ALL
SELECT 'total_rows', table_name, row_count, NULL
FROM warehouse_table_summary
WHERE table_name IN ('fact_monthly', 'dim_driver')
UNION ALL
SELECT 'years_out_of_range', table_name, years_out_of_range, NULL
FROM time_validity
WHERE table_name = 'dim_time'
UNION ALL
SELECT 'bad_times', table_name, bad_times, NULL FROM time_validity WHERE table_name = 'dim_time'
UNION ALL
SELECT 'rows_in_year', year::VARCHAR, count(*), NULL FROM fact_monthly GROUP BY year
UNION ALL (
    SELECT 'top_state', state::VARCHAR, count(*), NULL FROM fact_monthly WHERE state IS NOT NULL
    GROUP BY state ORDER BY count(*) DESC, state LIMIT 3
)
UNION ALL (
    SELECT 'busiest_year', year::VARCHAR, count(*), NULL FROM fact_monthly WHERE year IS NOT NULL
    GROUP BY year ORDER BY count(*) DESC, year LIMIT 1
)
UNION ALL (
    SELECT 'busiest_month', month::VARCHAR, count(*), NULL FROM fact_monthly WHERE month IS NOT NULL
    GROUP BY month ORDER BY count(*) DESC, month LIMIT 1
)
