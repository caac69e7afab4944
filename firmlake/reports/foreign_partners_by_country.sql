SELECT pais, any_value(description) AS country_name, count(*) AS n_rows, count(DISTINCT g.cnpj) AS n_companies,
       count(DISTINCT g.cnpj) FILTER (doc_alvo) AS n_targets
FROM partners p
LEFT JOIN gold_by_key g ON g.cnpj = p.cnpj
LEFT JOIN codes ON code_list = 'pais' AND code = pais
WHERE tipo_socio = 3
GROUP BY pais
