WITH marked AS (
    SELECT _c0 AS cnpj, changed_at, change_kind,
           changed_at > lag(changed_at) OVER (PARTITION BY _c0 ORDER BY changed_at) + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM partner_changes WHERE _c0 IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cnpj ORDER BY changed_at) AS session FROM marked
)
SELECT cnpj, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS n_changes,
       count(*) FILTER (change_kind = 'I') AS n_joined, count(*) FILTER (change_kind = 'D') AS n_left
FROM numbered
GROUP BY cnpj, session
