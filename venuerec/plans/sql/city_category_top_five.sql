WITH pieces AS (
    SELECT *, unnest(string_split(regexp_replace(categories, '[\[\]'']', '', 'g'), ',')) AS piece
    FROM businesses
    WHERE contains(lower(categories), 'restaurant') AND isfinite(stars)
),
members AS (
    SELECT DISTINCT lower(trim(coalesce(state, ''), ' ')) AS state, lower(trim(coalesce(city, ''), ' ')) AS city,
           lower(trim(piece, ' ')) AS category, business_id, name, stars
    FROM pieces
    WHERE trim(piece, ' ') <> ''
)
SELECT state, city, category,
       CAST(row_number() OVER (PARTITION BY state, city, category ORDER BY stars DESC, business_id) AS INTEGER) AS rank,
       business_id, name, stars
FROM members
QUALIFY rank <= 5
