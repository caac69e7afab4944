SELECT _c0 AS cnpj, _c2 AS natureza_text, READ_INT(_c2) AS natureza_juridica,
       _c3 AS qualificacao_text, READ_INT(_c3) AS qualificacao_responsavel
FROM raw_companies
