SELECT dataset, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS published_on,
       count(DISTINCT change_id) AS n_changes, count(*) - count(DISTINCT change_id) AS n_redeliveries,
       count(DISTINCT change_id) FILTER (published_at > changed_at + INTERVAL 48 HOURS) AS n_late,
       max(epoch_us(published_at) - epoch_us(changed_at)) / 1e6 AS max_delay_seconds
FROM (
    SELECT 'empresas' AS dataset, change_id, changed_at, published_at FROM company_changes
    UNION ALL SELECT 'socios', change_id, changed_at, published_at FROM partner_changes
)
GROUP BY 1, 2
