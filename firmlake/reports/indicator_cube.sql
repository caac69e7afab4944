SELECT ['size_form', 'size', 'form', 'all'][grouping(cod_porte, natureza_juridica) + 1] AS level,
       cod_porte, natureza_juridica, count(*) AS n_companies, sum(qtde_socios)::BIGINT AS n_partners,
       count(*) FILTER (flag_socio_estrangeiro) AS n_foreign, count(*) FILTER (doc_alvo) AS n_targets,
       n_targets / n_companies AS target_share
FROM gold
GROUP BY CUBE (cod_porte, natureza_juridica)
HAVING count(*) > 0
