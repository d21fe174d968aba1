SELECT DISTINCT b.f[15] AS business_id, b.f[1] AS city, b.f[2] AS stars, b.f[20] AS categories, b.f[23] AS name,
       b.f[36] AS review_count, b.f[38] AS state, b.f[44] AS full_address, b.f[66] AS latitude,
       b.f[69] AS longitude, t.f[2] AS text
FROM ${csv_fields} b
JOIN ${csv_fields} t ON b.f[15] = t.f[3]
WHERE b.dataset = 'business' AND t.dataset = 'tip' AND len(b.f) >= 69 AND b.f[15] NOT IN ('', 'business_id')
