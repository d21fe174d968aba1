SELECT t.business_id, user_id, tip_date, text, b.business_id IS NOT NULL AS matched,
       name, city, stars, latitude, longitude
FROM tips t
LEFT JOIN ${listed} b ON b.business_id = t.business_id
