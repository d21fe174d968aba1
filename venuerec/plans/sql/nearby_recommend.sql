WITH documents AS (SELECT * FROM index_docs),
best AS (
    SELECT * FROM ${usable}
    WHERE distance_km < 5
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY star_value DESC, doc_id) = 1
)
SELECT CAST(row_number() OVER (ORDER BY star_value DESC, business_id) AS INTEGER) AS rank,
       business_id, name, full_address, categories, stars, location,
       trim(concat_ws(' ', name, full_address, stars), ' ') AS line
FROM best
QUALIFY rank <= 5
