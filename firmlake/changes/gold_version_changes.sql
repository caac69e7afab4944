WITH versions AS (
    SELECT is_current, cnpj, qtde_socios, flag_socio_estrangeiro, bool_or(doc_alvo) AS doc_alvo
    FROM gold_releases
    WHERE cnpj IS NOT NULL
    GROUP BY ALL
)
SELECT cnpj, earlier.qtde_socios AS old_qtde_socios, later.qtde_socios AS new_qtde_socios,
       earlier.flag_socio_estrangeiro AS old_foreign, later.flag_socio_estrangeiro AS new_foreign,
       earlier.doc_alvo AS old_doc_alvo, later.doc_alvo AS new_doc_alvo
FROM (FROM versions WHERE NOT is_current) earlier
FULL JOIN (FROM versions WHERE is_current) later USING (cnpj)
WHERE (old_qtde_socios, old_foreign, old_doc_alvo) IS DISTINCT FROM (new_qtde_socios, new_foreign, new_doc_alvo)
