WITH paged AS (
    SELECT cnpj, nome_socio, (row_number() OVER in_order - 1) // 500 + 1 AS page
    FROM (SELECT DISTINCT cnpj, nome_socio, documento_socio FROM partners WHERE nome_socio IS NOT NULL)
    WINDOW in_order AS (PARTITION BY cnpj ORDER BY nome_socio, documento_socio NULLS LAST)
)
SELECT cnpj, coalesce(paged.page, 1)::INTEGER AS page, count(nome_socio)::INTEGER AS n_partners,
       min(nome_socio) AS first_partner, max(nome_socio) AS last_partner
FROM gold_by_key
LEFT JOIN paged USING (cnpj)
GROUP BY cnpj, paged.page
