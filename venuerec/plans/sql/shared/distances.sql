-- Every located request with every located business, and the haversine distance between them.
SELECT r.request_id, r.user_id, coalesce(r.category, '') AS category,
       b.business_id, b.name, b.stars, coalesce(b.categories, '') AS categories,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - r.ulat) / 2), 2)
           + cos(radians(r.ulat)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - r.ulon) / 2), 2)
       ))) AS distance_km
FROM nearby_requests r
JOIN ${listed} b
  ON abs(r.ulat) <= 90 AND abs(r.ulon) <= 180 AND abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
