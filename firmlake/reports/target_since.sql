SELECT cnpj, count(*) AS qtde_socios, list(entered_on ORDER BY entered_on NULLS LAST)[2] AS target_since,
       max(entered_on) AS last_entry
FROM partners
WHERE nome_socio IS NOT NULL AND cnpj IN (SELECT cnpj FROM gold WHERE doc_alvo)
GROUP BY cnpj
