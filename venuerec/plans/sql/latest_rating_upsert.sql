SELECT user_id, business_id, stars, review_date,
       min(delivery) OVER (PARTITION BY user_id, business_id) AS inserted_in, delivery AS written_in
FROM (SELECT *, CAST((review_id % 3 + 3) % 3 AS INTEGER) AS delivery FROM ${complete_reviews})
QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY review_date DESC, stars DESC, delivery) = 1
