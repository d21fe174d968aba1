WITH lists AS (SELECT request_id, count(*) AS entries FROM ${near_ranked} GROUP BY request_id)
SELECT CAST(floor(ulat * 16) AS INTEGER) AS cell_y, CAST(floor(ulon * 16) AS INTEGER) AS cell_x,
       coalesce(category, '') AS category, count(*) AS requests,
       count(*) FILTER (WHERE coalesce(entries, 0) < 5) AS short_lists,
       count(*) FILTER (WHERE entries IS NULL) AS empty_lists
FROM nearby_requests
LEFT JOIN lists USING (request_id)
WHERE abs(ulat) <= 90 AND abs(ulon) <= 180
GROUP BY 1, 2, 3
HAVING short_lists > 0
