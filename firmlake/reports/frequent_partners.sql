SELECT nome_socio, documento_socio, count(*) AS n_rows
FROM partners
WHERE nome_socio IS NOT NULL
GROUP BY nome_socio, documento_socio
HAVING count(*) * 500 >= (SELECT count(nome_socio) FROM partners)
