SELECT min(doc_id) AS doc_id, business_id, stars, text, count(*) AS copies
FROM index_docs
GROUP BY business_id, city, stars, categories, name, review_count, state, full_address, latitude, longitude, text
