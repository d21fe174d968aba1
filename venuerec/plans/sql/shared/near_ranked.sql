-- The starred businesses near every request, best first.
SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY stars DESC, business_id) AS INTEGER) AS rank
FROM ${near}
WHERE isfinite(stars)
