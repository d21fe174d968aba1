WITH located AS (
    SELECT business_id, lower(trim(coalesce(state, ''), ' ')) AS state, lower(trim(city, ' ')) AS city,
           latitude, longitude, abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe
    FROM ${listed} b
    WHERE trim(b.city, ' ') <> ''
),
cells AS (
    SELECT state, city, least((floor(latitude * 4) + 0.5) / 4, 90) AS lat,
           least((floor(longitude * 4) + 0.5) / 4, 180) AS lon, count(*) AS votes
    FROM located
    WHERE on_globe AND (latitude <> 0 OR longitude <> 0)
    GROUP BY 1, 2, 3, 4
),
centres AS (
    SELECT state, city, a.lat AS town_latitude, a.lon AS town_longitude,
           sum(b.votes) FILTER (2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
           ))) < 100) AS support
    FROM cells a JOIN cells b USING (state, city)
    GROUP BY 1, 2, 3, 4, a.votes
    HAVING 2 * support > sum(b.votes)
    QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY support DESC, a.votes DESC, a.lat, a.lon) = 1
),
readings AS (
    SELECT business_id, state, city, unnest([false, true]) AS swapped,
           unnest([latitude, longitude]) AS lat, unnest([longitude, latitude]) AS lon
    FROM located
),
in_town AS (
    SELECT business_id, swapped
    FROM readings
    JOIN centres USING (state, city)
    WHERE CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(lat - town_latitude) / 2), 2)
        + cos(radians(town_latitude)) * cos(radians(lat)) * pow(sin(radians(lon - town_longitude) / 2), 2)
    ))) END <= 100
)
SELECT business_id, state, city,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN business_id IN (SELECT business_id FROM in_town) THEN 'swapped'
            WHEN NOT on_globe THEN 'out_of_range'
            WHEN town_latitude IS NULL THEN 'undecided'
            ELSE 'elsewhere' END AS problem,
       latitude, longitude, town_latitude, town_longitude
FROM located
LEFT JOIN centres USING (state, city)
WHERE business_id NOT IN (SELECT business_id FROM in_town WHERE NOT swapped)
