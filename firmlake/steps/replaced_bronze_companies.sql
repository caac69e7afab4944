SELECT * FROM raw_companies
