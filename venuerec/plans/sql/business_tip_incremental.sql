SELECT business_id, coalesce(text, '') AS text, name, city, stars,
       min(CASE WHEN tip_date >= DATE '2016-01-01' THEN 2 ELSE 1 END) AS load_no
FROM businesses
JOIN tips USING (business_id)
GROUP BY ALL
