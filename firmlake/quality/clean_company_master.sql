WITH cleaned AS (
    SELECT lpad(trim(cnpj), 8, '0') AS cnpj,
           nullif(regexp_replace(trim(razao_social, ' '), ' +', ' ', 'g'), '') AS razao_social,
           natureza_juridica, capital_social,
           CASE READ_INT(cod_porte) WHEN 1 THEN '01' WHEN 3 THEN '03' WHEN 5 THEN '05' END AS cod_porte
    FROM companies
    WHERE regexp_full_match(cnpj, ' *[0-9]{1,8} *')
)
SELECT *, count(*) OVER (PARTITION BY cnpj) AS n_source_rows
FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY cnpj
    ORDER BY (razao_social IS NULL)::INTEGER + (natureza_juridica IS NULL)::INTEGER
             + (capital_social IS NULL)::INTEGER + (cod_porte IS NULL)::INTEGER,
             razao_social NULLS LAST, natureza_juridica NULLS LAST, capital_social NULLS LAST, cod_porte NULLS LAST
) = 1
