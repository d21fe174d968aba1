SELECT business_id, count(*) AS in_reach, count(*) FILTER (WHERE rank <= 5) AS listed,
       count(*) FILTER (WHERE rank = 1) AS first_place,
       count(DISTINCT user_id) FILTER (WHERE rank <= 5) AS users_reached
FROM ${near_ranked}
GROUP BY business_id
