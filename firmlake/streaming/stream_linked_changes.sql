SELECT DISTINCT p.change_id AS partner_change_id, c.change_id AS company_change_id, p._c0 AS cnpj,
       p.changed_at AS joined_at, c.changed_at AS updated_at, p._c2 AS nome_socio, c._c5 AS cod_porte
FROM partner_changes p
JOIN company_changes c ON c._c0 = p._c0 AND abs(epoch_us(p.changed_at) - epoch_us(c.changed_at)) <= 3600000000
WHERE p.change_kind = 'I' AND c.change_kind = 'U'
