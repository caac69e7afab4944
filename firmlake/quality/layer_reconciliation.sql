WITH classes AS (
    SELECT CASE WHEN cnpj IS NULL THEN 'null_key'
                WHEN NOT EXISTS (FROM companies WHERE companies.cnpj = partners.cnpj) THEN 'orphan'
                WHEN nome_socio IS NULL THEN 'nameless'
                ELSE 'counted' END AS class
    FROM partners
)
SELECT (SELECT count(*) FROM companies) AS company_rows,
       count(*) AS partner_rows,
       count(*) FILTER (class = 'null_key') AS null_key_rows,
       count(*) FILTER (class = 'orphan') AS orphan_rows,
       count(*) FILTER (class = 'nameless') AS nameless_rows,
       count(*) FILTER (class = 'counted') AS counted_rows,
       (SELECT count(*) FROM gold) AS gold_rows,
       (SELECT coalesce(sum(qtde_socios), 0)::BIGINT FROM gold) AS gold_partner_total,
       (SELECT count(*) FROM gold WHERE qtde_socios = 0) AS gold_zero_rows
FROM classes
