WITH checked AS (
    SELECT file_name, line_no, line_text,
           CASE WHEN ends_with(file_name, 'EMPRECSV') THEN 7 WHEN ends_with(file_name, 'SOCIOCSV') THEN 11 END AS width,
           regexp_full_match(';' || line_text, '(?s)(;("([^"\\]|\\.)*"|[^";]*))+') AS well_quoted,
           regexp_extract_all(';' || line_text, '(?s);("(?:[^"\\]|\\.)*"|[^";]*)', 1) AS fields
    FROM landed_lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT file_name, line_no, line_text,
       CASE WHEN NOT well_quoted THEN 'bad_quoting'
            WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields'
            WHEN NOT regexp_full_match(trim(fields[1], '"'), '[0-9]{8}') THEN 'bad_key' END AS reason
FROM checked
WHERE width IS NOT NULL AND reason IS NOT NULL
