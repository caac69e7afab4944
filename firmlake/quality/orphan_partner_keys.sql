WITH repairs AS (
    SELECT cnpj, CASE WHEN regexp_full_match(cnpj, ' *[0-9]{1,8} *') THEN lpad(trim(cnpj), 8, '0') END AS repaired_key
    FROM (SELECT cnpj FROM companies UNION SELECT cnpj FROM partners)
)
SELECT cnpj, count(*) AS n_rows, repaired_key,
       coalesce(repaired_key IN (SELECT repaired_key FROM companies JOIN repairs USING (cnpj)), false) AS repair_matches
FROM partners
JOIN repairs USING (cnpj)
ANTI JOIN companies USING (cnpj)
GROUP BY cnpj, repaired_key
