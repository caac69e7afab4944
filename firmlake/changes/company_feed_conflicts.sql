SELECT change_id, cnpj, changed_at, change_kind,
       CASE WHEN change_kind = 'I' THEN 'already_registered'
            WHEN kind_before = 'D' THEN 'already_deleted'
            ELSE 'never_registered' END AS conflict
FROM (
    SELECT *, lag(change_kind) OVER (PARTITION BY cnpj ORDER BY changed_at, change_id) AS kind_before
    FROM (SELECT DISTINCT change_id, _c0 AS cnpj, changed_at, change_kind FROM company_changes WHERE _c0 IS NOT NULL)
)
WHERE (change_kind = 'I') = coalesce(kind_before <> 'D', cnpj IN (SELECT cnpj FROM gold_by_key))
