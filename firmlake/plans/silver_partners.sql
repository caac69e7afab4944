SELECT cnpj, tipo_socio, nome_socio, documento_socio, codigo_qualificacao_socio
FROM partners
