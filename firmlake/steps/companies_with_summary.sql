SELECT cnpj, cod_porte, qtde_socios, flag_socio_estrangeiro
FROM companies
LEFT JOIN (
    SELECT cnpj, count(nome_socio) AS qtde_socios, coalesce(bool_or(tipo_socio = 3), false) AS flag_socio_estrangeiro
    FROM partners
    GROUP BY cnpj
) USING (cnpj)
