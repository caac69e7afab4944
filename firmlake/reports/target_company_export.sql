SELECT nullif(cnpj, '') AS cnpj, nullif(razao_social, '') AS razao_social, capital_social, qtde_socios,
       flag_socio_estrangeiro
FROM gold
WHERE doc_alvo
