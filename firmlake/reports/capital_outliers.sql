WITH medians AS (
    SELECT cod_porte, natureza_juridica,
           list(capital_social ORDER BY capital_social)[(count(*) + 1) // 2] AS peer_median
    FROM companies
    WHERE capital_social > 0
    GROUP BY cod_porte, natureza_juridica
    HAVING count(*) >= 20
)
SELECT cnpj, c.cod_porte, c.natureza_juridica, capital_social, peer_median,
       CASE WHEN capital_social >= peer_median::DECIMAL(38, 2) * 100 THEN 'high'
            WHEN capital_social::DECIMAL(38, 2) * 100 <= peer_median THEN 'low' END AS direction
FROM companies c
JOIN medians m
  ON m.cod_porte IS NOT DISTINCT FROM c.cod_porte AND m.natureza_juridica IS NOT DISTINCT FROM c.natureza_juridica
WHERE capital_social > 0 AND direction IS NOT NULL
