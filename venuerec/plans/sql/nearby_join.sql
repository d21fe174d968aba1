SELECT request_id, business_id, distance_km FROM ${near}
