WITH documents AS ${decoded},
best AS (
    SELECT * FROM ${usable}
    WHERE distance_km < 5 AND contains(categories, 'Restaurants')
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY star_value DESC, message_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY star_value DESC, business_id) AS INTEGER) AS rank,
       business_id, message_id, name, star_value AS stars, location
FROM best
QUALIFY rank <= 5
