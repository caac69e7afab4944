WITH company_text AS (
    SELECT true AS is_current, * FROM raw_companies UNION ALL SELECT false, * FROM prior_companies
), partner_text AS (
    SELECT true AS is_current, * FROM raw_partners UNION ALL SELECT false, * FROM prior_partners
), cells AS (
    SELECT is_current, 'natureza_juridica' AS column_name, _c2 AS value FROM company_text
    UNION ALL SELECT is_current, 'qualificacao_responsavel', _c3 FROM company_text
    UNION ALL SELECT is_current, 'cod_porte', _c5 FROM company_text
    UNION ALL SELECT is_current, 'tipo_socio', _c1 FROM partner_text
    UNION ALL SELECT is_current, 'codigo_qualificacao_socio', _c4 FROM partner_text
    UNION ALL SELECT is_current, 'pais', _c6 FROM partner_text
    UNION ALL SELECT is_current, 'age_band', _c10 FROM partner_text
), counts AS (
    SELECT column_name, count(*) FILTER (NOT is_current) AS n_prior, count(*) FILTER (is_current) AS n_current
    FROM cells
    GROUP BY column_name, value
), totals AS (
    SELECT column_name, sum(n_prior)::BIGINT AS prior_rows, sum(n_current)::BIGINT AS current_rows
    FROM counts
    GROUP BY column_name
)
SELECT column_name, prior_rows, current_rows, count(*) FILTER (n_prior = 0) AS n_new_values,
       count(*) FILTER (n_current = 0) AS n_vanished_values,
       sum(abs(n_current * prior_rows - n_prior * current_rows)) / nullif(2 * prior_rows * current_rows, 0) AS drift
FROM counts JOIN totals USING (column_name)
GROUP BY column_name, prior_rows, current_rows
