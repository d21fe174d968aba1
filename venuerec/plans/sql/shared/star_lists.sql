-- The five best-starred names of every search request.
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY max(stars) DESC, name) AS INTEGER) AS rank,
       name,
       max(stars) AS stars
FROM ${matches}
WHERE name <> '' AND isfinite(stars)
GROUP BY request_id, name
QUALIFY rank <= 5
