WITH pieces AS (
    SELECT business_id, unnest(string_split(regexp_replace(categories, '[\[\]'']', '', 'g'), ',')) AS piece
    FROM businesses
),
members AS (SELECT DISTINCT business_id, trim(piece, ' ') AS category FROM pieces WHERE trim(piece, ' ') <> '')
SELECT *, count(*) OVER (PARTITION BY category) AS category_size FROM members
