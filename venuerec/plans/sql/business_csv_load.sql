WITH documents AS (
    SELECT record_id, f, f[2] AS stars, f[66] AS latitude, f[69] AS longitude
    FROM ${csv_fields}
    WHERE dataset = 'business'
),
judged AS (
    SELECT *,
           CASE WHEN coalesce(len(f), 0) < 69 THEN 'malformed'
                WHEN stars = 'stars' THEN 'header'
                WHEN f[15] = '' THEN 'no_id'
                WHEN star_value IS NULL THEN 'bad_stars'
                WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN 'ok'
                ELSE 'bad_position' END AS status
    FROM ${with_numbers}
),
loaded AS (
    SELECT record_id, f[15] AS business_id, nullif(f[23], '') AS name, nullif(f[1], '') AS city,
           nullif(f[38], '') AS state, nullif(f[20], '') AS categories, nullif(f[44], '') AS full_address,
           star_value AS stars, TRY_CAST(regexp_extract(f[36], '^[0-9]{1,9}$') AS INTEGER) AS review_count,
           lat AS latitude, lon AS longitude
    FROM judged
    WHERE status = 'ok'
)
SELECT * FROM (SELECT record_id, status FROM judged) LEFT JOIN loaded USING (record_id)
