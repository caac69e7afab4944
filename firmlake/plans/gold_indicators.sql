SELECT cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo
FROM gold
