SELECT cnpj, razao_social, natureza_juridica, form.description AS natureza_descricao,
       qualificacao_responsavel, role.description AS qualificacao_descricao
FROM companies
LEFT JOIN codes form ON form.code_list = 'natureza' AND form.code = natureza_juridica
LEFT JOIN codes role ON role.code_list = 'qualificacao' AND role.code = qualificacao_responsavel
