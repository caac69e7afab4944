SELECT column_name, raw_value, count(*) AS n_rows
FROM (
    SELECT 'natureza_juridica' AS column_name, _c2 AS raw_value FROM raw_companies WHERE READ_INT(_c2) IS NULL
    UNION ALL SELECT 'qualificacao_responsavel', _c3 FROM raw_companies WHERE READ_INT(_c3) IS NULL
    UNION ALL SELECT 'capital_social', _c4 FROM raw_companies WHERE READ_FLOAT(_c4) IS NULL
    UNION ALL SELECT 'tipo_socio', _c1 FROM raw_partners WHERE READ_INT(_c1) IS NULL
)
WHERE raw_value IS NOT NULL
GROUP BY column_name, raw_value
