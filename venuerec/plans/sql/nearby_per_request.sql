SELECT request_id, rank, business_id, name, stars, distance_km FROM ${near_ranked} WHERE rank <= 5
