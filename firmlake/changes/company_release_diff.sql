WITH value_sets AS (
    SELECT is_current, _c0 AS cnpj, [
        list(DISTINCT _c1 ORDER BY _c1), list(DISTINCT _c2 ORDER BY _c2), list(DISTINCT _c3 ORDER BY _c3),
        list(DISTINCT _c4 ORDER BY _c4), list(DISTINCT _c5 ORDER BY _c5)
    ] AS fields
    FROM (SELECT true AS is_current, * FROM raw_companies UNION ALL SELECT false, * FROM prior_companies)
    WHERE _c0 IS NOT NULL
    GROUP BY is_current, _c0
)
SELECT cnpj,
       CASE WHEN earlier.fields IS NULL THEN 'added'
            WHEN later.fields IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN array_to_string([
           ['razao_social', 'natureza_juridica', 'qualificacao_responsavel', 'capital_social', 'cod_porte'][field]
           FOR field IN range(1, 6) IF earlier.fields[field] IS DISTINCT FROM later.fields[field]
       ], ',') END AS changed_fields
FROM (FROM value_sets WHERE NOT is_current) earlier
FULL JOIN (FROM value_sets WHERE is_current) later USING (cnpj)
WHERE earlier.fields IS DISTINCT FROM later.fields
