-- The reviews without any null.
SELECT *
FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL AND review_date IS NOT NULL
