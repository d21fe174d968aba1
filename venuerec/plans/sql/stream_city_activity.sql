SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, lower(trim(coalesce(city, ''), ' ')) AS city,
       count(*) AS messages, count(DISTINCT business_id) AS businesses
FROM ${decoded}
GROUP BY 1, 2
