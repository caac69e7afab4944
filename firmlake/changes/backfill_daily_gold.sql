WITH company_feed AS (
    SELECT *, CAST(make_timestamp(epoch_us(changed_at)) AS DATE) AS day FROM company_changes WHERE _c0 IS NOT NULL
), partner_feed AS (
    SELECT *, CAST(make_timestamp(epoch_us(changed_at)) AS DATE) AS day FROM partner_changes WHERE _c0 IS NOT NULL
), days AS (
    SELECT day AS gold_day FROM company_feed UNION SELECT day FROM partner_feed
), last_company_changes AS (
    FROM days JOIN company_feed ON day <= gold_day
    QUALIFY row_number() OVER (PARTITION BY gold_day, _c0 ORDER BY changed_at DESC, change_id DESC) = 1
), last_partner_changes AS (
    FROM days JOIN partner_feed ON day <= gold_day
    QUALIFY row_number() OVER (PARTITION BY gold_day, _c0, _c2, _c3 ORDER BY changed_at DESC, change_id DESC) = 1
), daily_companies AS (
    FROM (FROM days, raw_companies) ANTI JOIN last_company_changes USING (gold_day, _c0)
    UNION ALL BY NAME
    FROM last_company_changes WHERE change_kind <> 'D'
), daily_partners AS (
    FROM (FROM days, raw_partners) p
    ANTI JOIN last_partner_changes c
      ON c.gold_day = p.gold_day AND c._c0 = p._c0
     AND c._c2 IS NOT DISTINCT FROM p._c2 AND c._c3 IS NOT DISTINCT FROM p._c3
    UNION ALL BY NAME
    FROM last_partner_changes WHERE change_kind <> 'D'
), summary AS (
    SELECT gold_day, _c0, count(_c2) AS named, bool_or(READ_INT(_c1) = 3) AS has_foreign
    FROM daily_partners
    GROUP BY gold_day, _c0
)
SELECT gold_day, count(*) AS n_companies, CAST(coalesce(sum(named), 0) AS BIGINT) AS n_partners,
       count(*) FILTER (has_foreign) AS n_foreign, count(*) FILTER (_c5 = '03' AND named > 1) AS n_targets
FROM daily_companies
LEFT JOIN summary USING (gold_day, _c0)
GROUP BY gold_day
UNION ALL
SELECT gold_day, 0, 0, 0, 0 FROM days ANTI JOIN daily_companies USING (gold_day)
