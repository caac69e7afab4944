WITH last_changes AS (
    FROM partner_changes
    WHERE _c0 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _c0, _c2, _c3 ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT _c0 AS cnpj, READ_INT(_c1) AS tipo_socio, _c2 AS nome_socio, _c3 AS documento_socio,
       _c4 AS codigo_qualificacao_socio
FROM (
    FROM raw_partners p
    ANTI JOIN last_changes c ON c._c0 = p._c0 AND c._c2 IS NOT DISTINCT FROM p._c2 AND c._c3 IS NOT DISTINCT FROM p._c3
    UNION ALL BY NAME
    FROM last_changes WHERE change_kind <> 'D'
)
