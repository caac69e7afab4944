WITH held AS (
    FROM seats JOIN gold_by_key USING (cnpj)
)
SELECT other.cnpj, count(DISTINCT [nome_socio, documento_socio]) AS n_link_partners, min(target.cnpj) AS first_target
FROM held other
JOIN held target USING (nome_socio, documento_socio)
WHERE target.doc_alvo AND NOT other.doc_alvo
GROUP BY other.cnpj
