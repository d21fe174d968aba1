WITH fields AS (
    SELECT record_id, len(f) AS size, trim(f[1], ' ') AS user_id, trim(f[4], ' ') AS business_id,
           trim(f[6], ' ') AS star_text,
           TRY_CAST(regexp_extract(trim(f[7], ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS review_date
    FROM ${csv_fields}
    WHERE dataset = 'review'
),
judged AS (
    SELECT *,
           CASE WHEN coalesce(size, 0) < 7 THEN 'malformed'
                WHEN star_text = 'stars' THEN 'header'
                WHEN user_id = '' OR business_id = '' THEN 'no_id'
                WHEN NOT regexp_full_match(star_text, '-?[0-9]+([.][0-9]+)?') THEN 'bad_stars'
                WHEN year(review_date) > 0 THEN 'ok'
                ELSE 'bad_date' END AS status
    FROM fields
),
loaded AS (
    SELECT record_id, user_id, business_id, CAST(star_text AS DOUBLE) AS stars, review_date,
           epoch_ms(CAST(review_date AS TIMESTAMP)) AS rated_ms
    FROM judged
    WHERE status = 'ok'
)
SELECT * FROM (SELECT record_id, status FROM judged) LEFT JOIN loaded USING (record_id)
