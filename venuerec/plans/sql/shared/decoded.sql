-- The messages that are JSON objects, as documents.
SELECT message_id, sent_at,
       body ->> 'Business_Id' AS business_id, body ->> 'city' AS city, body ->> 'stars' AS stars,
       body ->> 'categories' AS categories, body ->> 'name' AS name,
       body ->> 'review_count' AS review_count, body ->> 'state' AS state,
       body ->> 'full_address' AS full_address, body ->> 'latitude' AS latitude,
       body ->> 'longitude' AS longitude, body ->> 'text' AS text
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM topic_messages)
WHERE json_type(body) = 'OBJECT'
