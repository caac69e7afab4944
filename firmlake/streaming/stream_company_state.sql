SELECT _c0 AS cnpj, change_id, changed_at, change_kind = 'D' AS deleted,
       CASE WHEN NOT deleted THEN _c1 END AS razao_social,
       CASE WHEN NOT deleted THEN READ_AMOUNT(_c4) END AS capital_social,
       CASE WHEN NOT deleted THEN _c5 END AS cod_porte
FROM company_changes
WHERE _c0 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _c0 ORDER BY changed_at DESC, change_id DESC) = 1
