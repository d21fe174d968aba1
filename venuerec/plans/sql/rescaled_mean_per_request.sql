SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, business_id) AS INTEGER) AS rank,
       business_id, name, score,
       score * 5 / (1 + greatest(0, max(score) OVER (PARTITION BY request_id))) AS shown
FROM ${matches}
JOIN (SELECT business_id, sum(stars) / count(*) AS score FROM ${ratings} GROUP BY business_id) USING (business_id)
QUALIFY rank <= 5
