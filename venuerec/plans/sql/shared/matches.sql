-- Every search request with every restaurant that it matches.
SELECT r.request_id, r.user_id, b.business_id, b.name, b.stars
FROM search_requests r
JOIN ${listed} b
  ON contains(lower(b.categories), 'restaurant')
 AND contains(lower(b.categories), lower(coalesce(r.food, '')))
 AND contains(lower(coalesce(b.city, '')), lower(coalesce(r.city, '')))
 AND contains(lower(coalesce(b.state, '')), lower(coalesce(r.state, '')))
