WITH RECURSIVE held (cnpj, distance, via_cnpj) USING KEY (cnpj) AS (
    SELECT DISTINCT cnpj, 0, cnpj FROM partners WHERE tipo_socio = 3 AND cnpj IS NOT NULL
    UNION ALL
    SELECT owned, min(held.distance) + 1, min(held.via_cnpj)
    FROM held
    JOIN ownership ON owner = held.cnpj
    ANTI JOIN recurring.held seen ON seen.cnpj = owned
    GROUP BY owned
)
SELECT cnpj, distance, via_cnpj FROM gold_by_key LEFT JOIN held USING (cnpj)
