WITH headings AS (
    SELECT 'empresas' AS dataset, '_c' || range AS column_name FROM range(7)
    UNION ALL
    SELECT 'socios', '_c' || range FROM range(11)
), cells AS (
    SELECT 'empresas' AS dataset, * FROM raw_companies UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'socios', * FROM raw_partners UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), commonest AS (
    SELECT dataset, column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY dataset, column_name, value
    QUALIFY row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT dataset, column_name, count(cells.dataset) AS n_rows, n_rows - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       any_value(top_value) AS top_value, coalesce(any_value(top_count), 0) AS top_count
FROM headings
LEFT JOIN cells USING (dataset, column_name)
LEFT JOIN commonest USING (dataset, column_name)
GROUP BY dataset, column_name
