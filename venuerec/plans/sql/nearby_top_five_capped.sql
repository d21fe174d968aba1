WITH documents AS (SELECT * FROM index_docs),
placed AS (
    SELECT *, row_number() OVER (ORDER BY star_value DESC, business_id, doc_id) AS place
    FROM ${usable}
    WHERE distance_km < 5
    QUALIFY place <= 150
)
SELECT CAST(row_number() OVER (ORDER BY min(place)) AS INTEGER) AS rank, business_id,
       first(doc_id ORDER BY place) AS doc_id, first(name ORDER BY place) AS name,
       first(star_value ORDER BY place) AS stars, count(*) AS places
FROM placed
GROUP BY business_id
QUALIFY rank <= 5
