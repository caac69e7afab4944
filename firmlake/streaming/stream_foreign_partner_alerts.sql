SELECT _c0 AS cnpj, change_id, changed_at, _c2 AS nome_socio, READ_INT(_c6) AS pais
FROM partner_changes
WHERE READ_INT(_c1) = 3 AND change_kind <> 'D'
  AND _c0 IN (SELECT cnpj FROM gold_by_key WHERE NOT flag_socio_estrangeiro)
QUALIFY row_number() OVER (PARTITION BY _c0 ORDER BY changed_at, change_id) = 1
