-- The rows of a relation called `documents`, with their text numbers read.
SELECT *,
       TRY_CAST(regexp_extract(stars, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS star_value,
       TRY_CAST(regexp_extract(latitude, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS lat,
       TRY_CAST(regexp_extract(longitude, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS lon
FROM documents
