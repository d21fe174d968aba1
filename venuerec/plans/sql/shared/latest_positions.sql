-- The id of each user's last request with coordinates in range.
SELECT request_id
FROM nearby_requests
WHERE user_id IS NOT NULL AND abs(ulat) <= 90 AND abs(ulon) <= 180
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, request_id DESC) = 1
