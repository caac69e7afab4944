WITH repaired AS (
    SELECT REPAIR_KEY(cnpj) AS repaired_key, count(nome_socio) AS named,
           coalesce(bool_or(tipo_socio = 3), false) AS has_foreign
    FROM partners
    GROUP BY 1
)
SELECT cnpj, repaired_key, qtde_socios, flag_socio_estrangeiro, bool_or(doc_alvo) AS doc_alvo,
       named AS repaired_qtde_socios, has_foreign AS repaired_foreign,
       coalesce(bool_or(cod_porte = '03'), false) AND named > 1 AS repaired_doc_alvo
FROM gold JOIN repaired ON repaired_key = REPAIR_KEY(cnpj)
WHERE named <> qtde_socios OR has_foreign <> flag_socio_estrangeiro
GROUP BY cnpj, repaired_key, qtde_socios, flag_socio_estrangeiro, named, has_foreign
