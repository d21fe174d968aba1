-- Every CSV record with its unquoted fields, counted from 1; they are null if it is badly quoted.
SELECT *,
       CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*))*') THEN [
           CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
       ] END AS f
FROM csv_records
