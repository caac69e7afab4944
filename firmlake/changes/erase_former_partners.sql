WITH retained AS (
    FROM partner_releases WHERE NOT is_current
), former AS (
    SELECT nome_socio AS name, documento_socio AS document
    FROM retained
    WHERE tipo_socio IN (2, 3) AND nome_socio IS NOT NULL
    EXCEPT
    SELECT nome_socio, documento_socio FROM partners
)
SELECT cnpj, tipo_socio, if(name IS NULL, nome_socio, 'ERASED') AS nome_socio,
       if(name IS NULL, documento_socio, NULL) AS documento_socio, codigo_qualificacao_socio
FROM retained
LEFT JOIN former ON name = nome_socio AND document IS NOT DISTINCT FROM documento_socio
