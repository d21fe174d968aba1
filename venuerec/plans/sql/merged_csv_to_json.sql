SELECT f[1] AS business_id, f[2] AS city, f[3] AS stars, f[4] AS categories, f[5] AS name, f[6] AS review_count,
       f[7] AS state, f[8] AS full_address, f[9] AS latitude, f[10] AS longitude, f[11] AS text
FROM ${csv_fields}
WHERE dataset = 'merged' AND line <> '' AND f IS NOT NULL
