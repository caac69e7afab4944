SELECT cnpj, nome_socio, documento_socio,
       CASE WHEN old_roles IS NULL THEN 'joined' WHEN new_roles IS NULL THEN 'left' ELSE 'role_changed' END AS change
FROM (
    SELECT cnpj, nome_socio, documento_socio,
           list_sort(list(DISTINCT codigo_qualificacao_socio) FILTER (NOT is_current)) AS old_roles,
           list_sort(list(DISTINCT codigo_qualificacao_socio) FILTER (is_current)) AS new_roles
    FROM partner_releases
    WHERE cnpj IS NOT NULL
    GROUP BY cnpj, nome_socio, documento_socio
)
WHERE old_roles IS DISTINCT FROM new_roles
