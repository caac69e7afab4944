WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj) AS n_partners FROM seats
)
SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, count(*) AS n_shared,
       n_shared / (a.n_partners + b.n_partners - n_shared) AS jaccard
FROM sized a
JOIN sized b USING (nome_socio, documento_socio)
WHERE a.cnpj < b.cnpj
GROUP BY a.cnpj, b.cnpj, a.n_partners, b.n_partners
HAVING count(*) >= 2
