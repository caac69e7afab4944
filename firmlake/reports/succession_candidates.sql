SELECT cnpj, youngest_age_band, qtde_socios, doc_alvo, capital_social
FROM gold_by_key
JOIN (
    SELECT cnpj, min(age_band) AS youngest_age_band
    FROM partners
    GROUP BY cnpj
    HAVING count(*) = count(*) FILTER (tipo_socio = 2 AND age_band IN (8, 9))
) USING (cnpj)
