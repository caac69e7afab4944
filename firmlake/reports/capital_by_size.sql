WITH ranked AS (
    SELECT cod_porte, capital_social, count(capital_social) OVER size AS n,
           row_number() OVER (size ORDER BY capital_social NULLS LAST) AS place
    FROM companies
    WINDOW size AS (PARTITION BY cod_porte)
)
SELECT cod_porte, count(*) AS n_companies, count(capital_social) AS n_amounts, sum(capital_social) AS total_capital,
       max(capital_social) FILTER (place = (n + 1) // 2) AS median_capital,
       max(capital_social) FILTER (place = (99 * n + 99) // 100) AS p99_capital,
       sum(capital_social) FILTER (place > n - (n + 99) // 100) AS top_percent_capital
FROM ranked
GROUP BY cod_porte
