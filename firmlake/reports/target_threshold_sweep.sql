WITH histogram AS (
    SELECT cod_porte, qtde_socios, count(*) AS n_companies FROM gold GROUP BY cod_porte, qtde_socios
)
SELECT h.cod_porte, h.qtde_socios, h.n_companies,
       coalesce(sum(peer.n_companies) FILTER (peer.qtde_socios > h.qtde_socios), 0)::BIGINT AS n_above,
       n_above / sum(peer.n_companies) AS share_above
FROM histogram h
JOIN histogram peer ON peer.cod_porte IS NOT DISTINCT FROM h.cod_porte
GROUP BY h.cod_porte, h.qtde_socios, h.n_companies
