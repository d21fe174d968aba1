SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY stars DESC, business_id) AS INTEGER) AS rank,
       request_id, business_id, stars, distance_km
FROM ${distances} d
WHERE request_id IN ${latest_positions}
  AND distance_km < 5 AND isfinite(stars) AND contains(categories, 'Restaurants')
  AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = d.user_id AND r.business_id = d.business_id)
QUALIFY rank <= 5
