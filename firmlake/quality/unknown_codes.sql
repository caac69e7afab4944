SELECT column_name, code, count(*) AS n_rows
FROM (
    SELECT 'natureza_juridica' AS column_name, 'natureza' AS code_list, natureza_juridica AS code FROM companies
    UNION ALL SELECT 'qualificacao_responsavel', 'qualificacao', qualificacao_responsavel FROM companies
    UNION ALL SELECT 'codigo_qualificacao_socio', 'qualificacao', READ_INT(codigo_qualificacao_socio) FROM partners
    UNION ALL SELECT 'pais', 'pais', pais FROM partners
) used
ANTI JOIN codes USING (code_list, code)
WHERE code IS NOT NULL
GROUP BY column_name, code
