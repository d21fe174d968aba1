SELECT lower(trim(coalesce(state, ''), ' ')) AS feed_state, lower(trim(coalesce(city, ''), ' ')) AS feed_city,
       row_number() OVER (PARTITION BY feed_state, feed_city ORDER BY doc_id) AS line_no,
       business_id, city, stars, categories, name, review_count, state, full_address, latitude, longitude, text
FROM index_docs
WHERE contains(lower(categories), 'restaurant')
