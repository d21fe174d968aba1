-- Every request with the businesses of its category within 5 km.
SELECT * FROM ${distances} WHERE distance_km < 5 AND contains(categories, category)
