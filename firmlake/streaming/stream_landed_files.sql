SELECT file_name, _c0 AS cnpj, READ_INT(_c1) AS tipo_socio, _c2 AS nome_socio, _c3 AS documento_socio,
       _c4 AS codigo_qualificacao_socio
FROM landed_rows
WHERE ends_with(file_name, 'SOCIOCSV')
