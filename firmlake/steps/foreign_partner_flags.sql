SELECT cnpj, coalesce(bool_or(tipo_socio = 3), false) AS flag_socio_estrangeiro FROM partners GROUP BY cnpj
