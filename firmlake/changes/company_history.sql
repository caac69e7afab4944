WITH states AS (
    SELECT _c0 AS cnpj, changed_at, CASE WHEN change_kind = 'D' THEN [] ELSE [_c1, _c4, _c5] END AS state
    FROM company_changes
    WHERE _c0 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _c0, changed_at ORDER BY change_id DESC) = 1
), openings AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cnpj ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY cnpj ORDER BY changed_at) AS valid_to FROM openings
)
SELECT cnpj, changed_at AS valid_from, valid_to,
       state[1] AS razao_social, state[2] AS capital_text, state[3] AS cod_porte
FROM periods
WHERE len(state) > 0
