SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6
FROM landed_rows
WHERE ends_with(file_name, 'EMPRECSV')
