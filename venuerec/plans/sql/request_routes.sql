WITH reviewed AS (SELECT DISTINCT user_id, business_id FROM ${complete_reviews}),
counted AS (
    SELECT m.request_id, count(*) AS candidates, count(own.user_id) AS own_rated
    FROM ${matches} m
    LEFT JOIN reviewed own ON own.user_id = m.user_id AND own.business_id = m.business_id
    WHERE m.business_id IN (SELECT business_id FROM reviewed)
    GROUP BY m.request_id
)
SELECT request_id, CASE WHEN own_rated > 0 THEN 'model' ELSE 'stars' END AS route,
       coalesce(candidates, 0) AS candidates, coalesce(own_rated, 0) AS own_rated
FROM search_requests
LEFT JOIN counted USING (request_id)
