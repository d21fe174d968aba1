WITH restaurants AS (SELECT * FROM businesses WHERE contains(lower(categories), 'restaurant')),
searches AS (
    SELECT lower(coalesce(food, '')) AS food, lower(coalesce(city, '')) AS city, lower(coalesce(state, '')) AS state,
           count(*) AS requests
    FROM search_requests
    WHERE request_id NOT IN (SELECT request_id FROM ${matches})
    GROUP BY 1, 2, 3
)
SELECT *,
       CASE WHEN NOT EXISTS (
                SELECT 1 FROM restaurants r
                WHERE contains(lower(coalesce(r.city, '')), s.city) AND contains(lower(coalesce(r.state, '')), s.state)
            ) THEN 'place'
            WHEN NOT EXISTS (SELECT 1 FROM restaurants r WHERE contains(lower(r.categories), s.food)) THEN 'food'
            ELSE 'combination' END AS cause
FROM searches s
