WITH documents AS (SELECT * FROM index_docs),
newest AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS document_count
    FROM ${usable}
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY doc_id DESC) = 1
)
SELECT cells_per_degree,
       CAST(floor(lat * cells_per_degree) AS INTEGER) AS cell_y,
       CAST(floor(lon * cells_per_degree) AS INTEGER) AS cell_x,
       count(*) AS businesses, CAST(sum(document_count) AS BIGINT) AS documents, avg(star_value) AS mean_stars
FROM (SELECT *, unnest([1, 16, 256]) AS cells_per_degree FROM newest)
GROUP BY ALL
