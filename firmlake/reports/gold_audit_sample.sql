SELECT cnpj, qtde_socios, flag_socio_estrangeiro, doc_alvo, count(*) OVER stratum AS stratum_size
FROM gold_by_key
WINDOW stratum AS (PARTITION BY flag_socio_estrangeiro, doc_alvo)
QUALIFY row_number() OVER (stratum ORDER BY sha256(cnpj)) <= (stratum_size + 99) // 100
