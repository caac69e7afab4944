SELECT p.change_id, p.cnpj, p.changed_at,
       CASE WHEN c.change_kind IS NULL THEN r.cod_porte WHEN c.change_kind <> 'D' THEN c._c5 END AS cod_porte,
       CASE WHEN c.change_kind = 'D' THEN 'deleted'
            WHEN c.change_kind IS NOT NULL THEN 'change'
            WHEN r.cnpj IS NOT NULL THEN 'release'
            ELSE 'unknown' END AS source
FROM (SELECT DISTINCT change_id, _c0 AS cnpj, changed_at FROM partner_changes) p
LEFT JOIN company_changes c ON c._c0 = p.cnpj AND c.changed_at <= p.changed_at
LEFT JOIN (SELECT cnpj, min(cod_porte) AS cod_porte FROM companies GROUP BY cnpj) r ON r.cnpj = p.cnpj
QUALIFY row_number() OVER (PARTITION BY p.change_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
