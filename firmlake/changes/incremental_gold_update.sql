WITH last_company_changes AS (
    FROM company_changes
    WHERE _c0 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _c0 ORDER BY changed_at DESC, change_id DESC) = 1
), last_partner_changes AS (
    FROM partner_changes
    WHERE _c0 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _c0, _c2, _c3 ORDER BY changed_at DESC, change_id DESC) = 1
), merged_companies AS (
    FROM raw_companies ANTI JOIN last_company_changes USING (_c0)
    UNION ALL BY NAME
    FROM last_company_changes WHERE change_kind <> 'D'
), merged_partners AS (
    FROM raw_partners p
    ANTI JOIN last_partner_changes c
      ON c._c0 = p._c0 AND c._c2 IS NOT DISTINCT FROM p._c2 AND c._c3 IS NOT DISTINCT FROM p._c3
    UNION ALL BY NAME
    FROM last_partner_changes WHERE change_kind <> 'D'
), summary AS (
    SELECT _c0, count(_c2) AS named, bool_or(READ_INT(_c1) = 3) AS has_foreign FROM merged_partners GROUP BY _c0
)
SELECT _c0 AS cnpj, coalesce(named, 0) AS qtde_socios, coalesce(has_foreign, false) AS flag_socio_estrangeiro,
       coalesce(_c5 = '03' AND named > 1, false) AS doc_alvo,
       coalesce(_c0 IN (SELECT _c0 FROM company_changes UNION SELECT _c0 FROM partner_changes), false) AS touched
FROM merged_companies
LEFT JOIN summary USING (_c0)
