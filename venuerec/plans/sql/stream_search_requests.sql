WITH personal AS (SELECT request_id FROM ${matches} JOIN ${ratings} USING (user_id, business_id)),
lists AS (SELECT request_id, list(name ORDER BY rank) AS names FROM ${star_lists} GROUP BY request_id)
SELECT request_id, CASE WHEN request_id IN (SELECT * FROM personal) THEN 'model' ELSE 'stars' END AS route,
       CASE WHEN request_id NOT IN (SELECT * FROM personal) THEN coalesce(names, []) END AS names
FROM search_requests
LEFT JOIN lists USING (request_id)
