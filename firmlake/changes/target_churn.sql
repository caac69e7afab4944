WITH keys AS (
    SELECT is_current, cnpj, bool_or(doc_alvo) AS is_target, bool_or(cod_porte IS NOT DISTINCT FROM '03') AS is_small,
           max(qtde_socios) > 1 AS has_partners
    FROM gold_releases
    WHERE cnpj IS NOT NULL
    GROUP BY is_current, cnpj
)
SELECT cnpj, CASE WHEN later.is_target THEN 'gained' ELSE 'lost' END AS change,
       CASE WHEN earlier.is_target IS NULL THEN 'registered'
            WHEN later.is_target IS NULL THEN 'removed'
            WHEN earlier.is_small = later.is_small THEN 'partners'
            WHEN earlier.has_partners = later.has_partners THEN 'size'
            ELSE 'size_and_partners' END AS reason
FROM (FROM keys WHERE NOT is_current) earlier
FULL JOIN (FROM keys WHERE is_current) later USING (cnpj)
WHERE coalesce(earlier.is_target, false) <> coalesce(later.is_target, false)
