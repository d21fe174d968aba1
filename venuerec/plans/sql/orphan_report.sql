WITH mentions AS (
    SELECT 'reviews' AS source, business_id FROM reviews
    UNION ALL SELECT 'tips', business_id FROM tips
    UNION ALL SELECT 'index_docs', business_id FROM index_docs
)
SELECT s.source, count(m.source) AS total_rows,
       count(m.source) - count(m.business_id) AS null_rows,
       count(b.business_id) AS matched_rows,
       count(m.business_id) - count(b.business_id) AS orphan_rows,
       count(DISTINCT m.business_id) - count(DISTINCT b.business_id) AS orphan_ids,
       (SELECT count(*) FROM ${listed}) - count(DISTINCT b.business_id) AS unreferenced_businesses
FROM (VALUES ('reviews'), ('tips'), ('index_docs')) s(source)
LEFT JOIN mentions m ON m.source = s.source
LEFT JOIN ${listed} b ON b.business_id = m.business_id
GROUP BY s.source
