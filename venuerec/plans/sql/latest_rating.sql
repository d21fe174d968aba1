SELECT user_id, business_id, stars, review_date, epoch_ms(CAST(review_date AS TIMESTAMP)) AS rated_ms, versions
FROM ${ratings}
JOIN (
    SELECT user_id, business_id, count(DISTINCT review_id) AS versions FROM ${complete_reviews} GROUP BY ALL
) USING (user_id, business_id)
