SELECT business_id, name, count(*) AS raters,
       max(r.stars) FILTER (WHERE user_id = 'u7RegularDinerQx2LpA0w') AS own_stars
FROM ${scope} b
JOIN ${ratings} r USING (business_id)
GROUP BY business_id, name
