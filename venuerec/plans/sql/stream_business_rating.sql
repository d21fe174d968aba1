SELECT business_id, count(*) AS raters, avg(stars) AS mean_rating, max(review_date) AS last_date
FROM ${ratings}
GROUP BY business_id
