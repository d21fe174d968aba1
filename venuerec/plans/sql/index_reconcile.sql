WITH documents AS (
    SELECT * FROM index_docs
    WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY doc_id DESC) = 1
)
SELECT coalesce(d.business_id, b.business_id) AS business_id,
       CASE WHEN d.business_id IS NULL THEN 'not_indexed'
            WHEN b.business_id IS NULL THEN 'not_listed'
            WHEN d.name IS NOT DISTINCT FROM b.name AND d.star_value IS NOT DISTINCT FROM b.stars THEN 'same'
            ELSE 'differs' END AS status,
       d.doc_id, d.star_value AS indexed_stars, b.stars AS listed_stars
FROM ${with_numbers} d
FULL JOIN ${listed} b ON d.business_id = b.business_id
