SELECT natureza_juridica, count(DISTINCT c.cnpj) AS n_companies, count(*) FILTER (tipo_socio = 1) AS n_corporate,
       count(*) FILTER (tipo_socio = 2) AS n_person, count(*) FILTER (tipo_socio = 3) AS n_foreign,
       count(p.cnpj) FILTER (coalesce(tipo_socio, 0) NOT IN (1, 2, 3)) AS n_other
FROM (SELECT DISTINCT cnpj, natureza_juridica FROM companies WHERE cnpj IS NOT NULL) c
LEFT JOIN partners p ON p.cnpj = c.cnpj
GROUP BY natureza_juridica
