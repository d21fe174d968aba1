SELECT DISTINCT business_id, city, stars, categories, name, review_count, state, full_address, latitude, longitude,
       coalesce(text, '') AS text
FROM businesses
JOIN tips USING (business_id)
