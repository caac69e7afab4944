WITH holders AS (
    SELECT cnpj, READ_INT(codigo_qualificacao_socio) AS qualificacao_responsavel,
           nome_socio, documento_socio, entered_on
    FROM partners
    WHERE nome_socio IS NOT NULL
), chosen AS (
    SELECT *, count(*) OVER seat AS n_candidates
    FROM holders
    WINDOW seat AS (PARTITION BY cnpj, qualificacao_responsavel)
    QUALIFY row_number() OVER (seat ORDER BY entered_on NULLS LAST, nome_socio, documento_socio NULLS LAST) = 1
)
SELECT cnpj, qualificacao_responsavel, coalesce(n_candidates, 0) AS n_candidates,
       nome_socio, documento_socio, entered_on
FROM companies
LEFT JOIN chosen USING (cnpj, qualificacao_responsavel)
