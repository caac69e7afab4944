SELECT year(entered_on)::INTEGER AS entry_year, count(*) AS n_partnerships, count(*) FILTER (has_stayed) AS n_stayed,
       count(*) FILTER (has_stayed) / count(*) AS retention
FROM (
    SELECT min(entered_on) FILTER (NOT is_current) AS entered_on, bool_or(is_current) AS has_stayed
    FROM partner_releases
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL
    GROUP BY cnpj, nome_socio, documento_socio
    HAVING bool_or(NOT is_current)
)
GROUP BY 1
