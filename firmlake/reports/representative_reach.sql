SELECT representative_name, representative_document, count(DISTINCT nome_socio) AS n_partners,
       count(DISTINCT cnpj) AS n_companies, count(DISTINCT pais) AS n_countries
FROM partners
WHERE tipo_socio = 3 AND representative_name IS NOT NULL
GROUP BY representative_name, representative_document
