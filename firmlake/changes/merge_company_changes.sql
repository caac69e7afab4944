WITH last_changes AS (
    FROM company_changes
    WHERE _c0 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _c0 ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT _c0 AS cnpj, _c1 AS razao_social, READ_INT(_c2) AS natureza_juridica,
       READ_INT(_c3) AS qualificacao_responsavel, READ_FLOAT(_c4) AS capital_social, _c5 AS cod_porte
FROM (
    FROM raw_companies ANTI JOIN last_changes USING (_c0)
    UNION ALL BY NAME
    FROM last_changes WHERE change_kind <> 'D'
)
