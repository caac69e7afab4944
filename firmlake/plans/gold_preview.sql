SELECT cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo
FROM gold
ORDER BY cnpj NULLS LAST, doc_alvo
LIMIT 10
