SELECT natureza_juridica,
       (row_number() OVER (PARTITION BY natureza_juridica ORDER BY capital_social DESC, cnpj))::INTEGER AS "position",
       cnpj, capital_social, qtde_socios
FROM (
    SELECT natureza_juridica, cnpj, qtde_socios, max(capital_social) AS capital_social
    FROM gold
    WHERE cnpj IS NOT NULL AND natureza_juridica IS NOT NULL AND capital_social IS NOT NULL
    GROUP BY natureza_juridica, cnpj, qtde_socios
)
QUALIFY "position" <= 10
