SELECT cnpj, razao_social, cod_porte FROM companies
