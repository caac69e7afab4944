WITH company_releases AS NOT MATERIALIZED (
    SELECT is_current, _c0 AS cnpj, _c1 AS razao_social, READ_INT(_c2) AS natureza_juridica,
           READ_INT(_c3) AS qualificacao_responsavel, READ_AMOUNT(_c4) AS capital_social, _c5 AS cod_porte
    FROM (SELECT true AS is_current, * FROM raw_companies UNION ALL SELECT false, * FROM prior_companies)
), partner_releases AS NOT MATERIALIZED (
    SELECT is_current, _c0 AS cnpj, READ_INT(_c1) AS tipo_socio, _c2 AS nome_socio, _c3 AS documento_socio,
           _c4 AS codigo_qualificacao_socio, READ_DATE(_c5) AS entered_on, READ_INT(_c6) AS pais,
           _c7 AS representative_document, _c8 AS representative_name, READ_INT(_c10) AS age_band
    FROM (SELECT true AS is_current, * FROM raw_partners UNION ALL SELECT false, * FROM prior_partners)
), companies AS NOT MATERIALIZED (
    SELECT * EXCLUDE (is_current) FROM company_releases WHERE is_current
), partners AS NOT MATERIALIZED (
    SELECT * EXCLUDE (is_current) FROM partner_releases WHERE is_current
), gold_releases AS NOT MATERIALIZED (
    SELECT c.*, coalesce(named, 0) AS qtde_socios, coalesce(has_foreign, false) AS flag_socio_estrangeiro,
           coalesce(cod_porte = '03' AND named > 1, false) AS doc_alvo
    FROM company_releases c
    LEFT JOIN (
        SELECT is_current, cnpj, count(nome_socio) AS named, bool_or(tipo_socio = 3) AS has_foreign
        FROM partner_releases
        GROUP BY is_current, cnpj
    ) p ON p.is_current = c.is_current AND p.cnpj = c.cnpj
), gold AS NOT MATERIALIZED (
    SELECT * EXCLUDE (is_current) FROM gold_releases WHERE is_current
), gold_by_key AS NOT MATERIALIZED (
    SELECT cnpj, qtde_socios, flag_socio_estrangeiro, bool_or(doc_alvo) AS doc_alvo,
           max(capital_social) AS capital_social
    FROM gold
    WHERE cnpj IS NOT NULL
    GROUP BY cnpj, qtde_socios, flag_socio_estrangeiro
), codes AS NOT MATERIALIZED (
    SELECT code_list, READ_INT(code) AS code, min(description) AS description FROM registry_codes GROUP BY 1, 2
), seats AS NOT MATERIALIZED (
    SELECT DISTINCT cnpj, nome_socio, documento_socio
    FROM partners
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio <> '***000000**'
), ownership AS NOT MATERIALIZED (
    SELECT DISTINCT left(documento_socio, 8) AS owner, cnpj AS owned
    FROM partners
    WHERE tipo_socio = 1 AND regexp_full_match(documento_socio, '[0-9]{14}') AND left(documento_socio, 8) <> cnpj
), landed_rows AS NOT MATERIALIZED (
    SELECT file_name, f[1] AS _c0, f[2] AS _c1, f[3] AS _c2, f[4] AS _c3, f[5] AS _c4, f[6] AS _c5, f[7] AS _c6,
           f[8] AS _c7, f[9] AS _c8, f[10] AS _c9, f[11] AS _c10
    FROM (
        SELECT file_name, [
            nullif(CASE WHEN starts_with(field, '"')
                        THEN regexp_replace(regexp_extract(field, '^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(';' || line_text, ';("(?:[^"\\]|\\.)*"?|[^;]*)', 1)
        ] AS f
        FROM landed_lines
        WHERE trim(line_text, ' ') <> ''
    )
)
