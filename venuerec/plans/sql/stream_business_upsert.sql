WITH documents AS ${decoded}
SELECT business_id, message_id, sent_at, name, categories, star_value AS stars, lat AS latitude, lon AS longitude,
       count(*) OVER (PARTITION BY business_id) AS messages
FROM ${usable}
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY sent_at DESC, message_id DESC) = 1
