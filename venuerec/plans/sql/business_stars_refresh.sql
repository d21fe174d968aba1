SELECT business_id, b.stars AS listed_stars, count(r.stars) AS raters, avg(r.stars) AS mean_rating,
       coalesce(floor(avg(r.stars) * 2 + 0.5) / 2, b.stars) AS new_stars
FROM ${listed} b
LEFT JOIN ${ratings} r USING (business_id)
GROUP BY business_id, b.stars
