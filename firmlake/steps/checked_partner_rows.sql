SELECT * FROM raw_partners
