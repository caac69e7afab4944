SELECT * FROM prior_companies
