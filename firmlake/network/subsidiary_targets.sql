SELECT owned AS cnpj, count(*) AS n_large_owners, min(owner) AS first_large_owner
FROM ownership
WHERE owned IN (SELECT cnpj FROM gold WHERE doc_alvo) AND owner IN (SELECT cnpj FROM companies WHERE cod_porte = '05')
GROUP BY owned
