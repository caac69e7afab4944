SELECT _c0 AS cnpj, _c4 AS capital_text, READ_FLOAT(_c4) AS capital_social, READ_AMOUNT(_c4) AS capital_exact
FROM raw_companies
