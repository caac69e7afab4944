SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, READ_INT(_c1) AS tipo_socio,
       count(*) FILTER (change_kind = 'I') AS n_joined, count(*) FILTER (change_kind = 'D') AS n_left,
       count(*) FILTER (change_kind NOT IN ('I', 'D')) AS n_updated, n_joined - n_left AS net_change
FROM (SELECT DISTINCT * FROM partner_changes)
GROUP BY change_day, tipo_socio
