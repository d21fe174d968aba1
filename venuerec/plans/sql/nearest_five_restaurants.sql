SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance_km, business_id) AS INTEGER) AS rank,
       business_id, distance_km, distance_km < 5 AS in_radius
FROM ${distances}
WHERE contains(categories, 'Restaurants')
QUALIFY rank <= 5
