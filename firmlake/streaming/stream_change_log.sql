SELECT DISTINCT change_id, change_kind, changed_at, published_at,
       _c0 AS cnpj, _c2 AS nome_socio, _c3 AS documento_socio,
       CASE WHEN published_at > changed_at + INTERVAL 48 HOURS THEN 'late' ELSE 'on_time' END AS route
FROM partner_changes
