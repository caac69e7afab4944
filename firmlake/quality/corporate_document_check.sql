WITH documents AS (
    SELECT documento_socio, count(*) AS n_rows,
           [TRY_CAST(documento_socio[i] AS INTEGER) FOR i IN range(1, 15)] AS digits
    FROM partners
    WHERE tipo_socio = 1
    GROUP BY documento_socio
), weighed AS (
    SELECT *,
           list_sum([digits[i] * [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 13)]) % 11 AS r1,
           list_sum([digits[i] * [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i] FOR i IN range(1, 14)]) % 11 AS r2
    FROM documents
)
SELECT documento_socio, n_rows,
       CASE WHEN NOT coalesce(regexp_full_match(documento_socio, '[0-9]{14}'), false) THEN 'malformed'
            WHEN digits[13] <> if(r1 < 2, 0, 11 - r1) OR digits[14] <> if(r2 < 2, 0, 11 - r2) THEN 'bad_check_digits'
            WHEN NOT EXISTS (FROM companies WHERE cnpj = left(documento_socio, 8)) THEN 'unknown_company'
            ELSE 'ok' END AS status
FROM weighed
