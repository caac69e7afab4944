WITH spellings AS (
    SELECT DISTINCT documento_socio, nome_socio, FOLD_NAME(nome_socio) AS folded
    FROM partners
    WHERE tipo_socio = 2 AND documento_socio <> '***000000**' AND folded <> ''
)
SELECT documento_socio, a.nome_socio AS name_a, b.nome_socio AS name_b,
       levenshtein(a.folded, b.folded)::INTEGER AS distance
FROM spellings a
JOIN spellings b USING (documento_socio)
WHERE a.nome_socio < b.nome_socio AND distance <= 2
