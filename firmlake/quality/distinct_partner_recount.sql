SELECT cnpj, qtde_socios, distinct_socios, doc_alvo,
       coalesce(cod_porte = '03' AND distinct_socios > 1, false) AS doc_alvo_distinct
FROM gold
JOIN (
    SELECT cnpj, count(DISTINCT [nome_socio, documento_socio]) AS distinct_socios
    FROM partners
    WHERE nome_socio IS NOT NULL
    GROUP BY cnpj
) USING (cnpj)
WHERE qtde_socios <> distinct_socios
