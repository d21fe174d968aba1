SELECT CAST(row_number() OVER (ORDER BY max(stars) DESC, name) AS INTEGER) AS rank, name, max(stars) AS stars
FROM ${scope}
WHERE name <> '' AND isfinite(stars)
GROUP BY name
QUALIFY rank <= 5
