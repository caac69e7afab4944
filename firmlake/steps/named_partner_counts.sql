SELECT cnpj, count(nome_socio) AS qtde_socios FROM partners GROUP BY cnpj
