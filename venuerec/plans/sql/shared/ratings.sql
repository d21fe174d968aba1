-- Per user and business, the latest complete review; ties go to the highest stars.
SELECT user_id, business_id, stars, review_date
FROM ${complete_reviews}
QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY review_date DESC, stars DESC) = 1
