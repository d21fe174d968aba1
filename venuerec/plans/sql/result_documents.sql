WITH documents AS (SELECT * FROM index_docs)
SELECT business_id, 'key' AS doc_key, name, full_address, categories, stars, location
FROM ${usable}
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY star_value DESC, doc_id) = 1
