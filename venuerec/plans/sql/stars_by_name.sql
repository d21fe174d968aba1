SELECT name, max(stars) AS stars, count(*) AS branches
FROM ${listed}
WHERE contains(lower(categories), 'restaurant') AND name <> '' AND isfinite(stars)
GROUP BY name
