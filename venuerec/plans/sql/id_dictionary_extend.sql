WITH mentions AS (
    SELECT 'user' AS kind, user_id AS entity_id, review_date FROM ${complete_reviews}
    UNION ALL SELECT 'business', business_id, review_date FROM ${complete_reviews}
),
entities AS (
    SELECT kind, entity_id, CASE WHEN min(review_date) < DATE '2015-01-01' THEN 1 ELSE 2 END AS added_in
    FROM mentions
    GROUP BY kind, entity_id
)
SELECT kind, entity_id,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY added_in, entity_id) AS INTEGER) AS entity_no, added_in
FROM entities
