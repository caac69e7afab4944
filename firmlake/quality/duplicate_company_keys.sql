SELECT _c0 AS cnpj, count(*) AS n_rows, count(DISTINCT [_c1, _c2, _c3, _c4, _c5, _c6]) AS n_versions,
       count(DISTINCT [_c5]) > 1 AS size_conflict
FROM raw_companies
WHERE _c0 IS NOT NULL
GROUP BY _c0
HAVING count(*) > 1
