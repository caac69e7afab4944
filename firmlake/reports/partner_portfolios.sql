SELECT nome_socio, documento_socio, count(*) AS n_companies, count(*) FILTER (doc_alvo) AS n_targets,
       sum(capital_social) AS total_capital
FROM (SELECT DISTINCT cnpj, nome_socio, documento_socio FROM partners WHERE nome_socio IS NOT NULL)
JOIN gold_by_key USING (cnpj)
GROUP BY nome_socio, documento_socio
HAVING count(*) >= 2
