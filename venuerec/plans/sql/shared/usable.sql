-- The usable rows of `documents`, with their distance from the default position.
SELECT *,
       latitude || ',' || longitude AS location,
       2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(lat - 36.1027496) / 2), 2)
           + cos(radians(36.1027496)) * cos(radians(lat)) * pow(sin(radians(lon + 115.1686673) / 2), 2)
       ))) AS distance_km
FROM ${with_numbers}
WHERE business_id IS NOT NULL AND star_value IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
