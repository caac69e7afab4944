SELECT _c0 AS cnpj, _c1 AS razao_social, READ_INT(_c2) AS natureza_juridica,
       READ_INT(_c3) AS qualificacao_responsavel, READ_FLOAT(_c4) AS capital_social, _c5 AS cod_porte
FROM raw_companies
