SELECT request_id, count(business_id) AS matches, count(DISTINCT name) AS names,
       max(stars) FILTER (WHERE isfinite(stars)) AS best_stars
FROM search_requests
LEFT JOIN ${matches} USING (request_id)
GROUP BY request_id
