WITH documents AS (SELECT * FROM index_docs)
SELECT doc_id,
       CASE WHEN d.stars = 'stars' THEN 'header'
            WHEN business_id IS NULL THEN 'no_id'
            WHEN star_value IS NULL THEN 'bad_stars'
            WHEN lat IS NULL OR lon IS NULL THEN 'bad_position'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
            ELSE 'ok' END AS status,
       star_value AS stars, lat AS latitude, lon AS longitude
FROM ${with_numbers} d
