WITH documents AS (SELECT * FROM index_docs)
SELECT doc_id, business_id, name, star_value AS stars, distance_km
FROM ${usable}
WHERE distance_km < 5 AND contains(categories, 'Restaurants')
