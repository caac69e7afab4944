SELECT cnpj, cod_porte, qtde_socios, flag_socio_estrangeiro, doc_alvo FROM gold
