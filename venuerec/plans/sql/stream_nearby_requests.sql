SELECT user_id, rank, request_id, business_id, stars, distance_km
FROM ${near_ranked}
WHERE rank <= 5 AND request_id IN ${latest_positions}
