WITH records AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY record_id) <= count(*) OVER () // 2 THEN 1 ELSE 2 END AS run_no
    FROM ${csv_fields}
    WHERE dataset = 'merged'
)
SELECT row_number() OVER (ORDER BY record_id) AS position, run_no, f[1] AS business_id, f[5] AS name, f[3] AS stars,
       f[11] AS text, record_id = max(record_id) OVER (PARTITION BY f[1]) AS newest
FROM records
WHERE line <> '' AND f IS NOT NULL
