SELECT cnpj, cod_porte, qtde_socios, flag_socio_estrangeiro FROM gold
