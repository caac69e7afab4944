SELECT tipo_socio, entry_month, n_entries, (sum(n_entries) OVER by_month)::BIGINT AS running_entries,
       (sum(n_entries) OVER (by_month RANGE INTERVAL 11 MONTHS PRECEDING))::BIGINT AS last_12_months
FROM (
    SELECT tipo_socio, date_trunc('month', entered_on)::DATE AS entry_month, count(*) AS n_entries
    FROM partners
    WHERE entered_on IS NOT NULL
    GROUP BY ALL
)
WINDOW by_month AS (PARTITION BY tipo_socio ORDER BY entry_month)
