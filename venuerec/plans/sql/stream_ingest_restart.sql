SELECT coalesce(business_id, '') AS business_id, count(*) FILTER (WHERE NOT added) AS docs_before,
       count(*) FILTER (WHERE added) AS docs_added, count(*) AS docs_after
FROM (SELECT business_id, false AS added FROM index_docs UNION ALL SELECT business_id, true FROM ${decoded})
GROUP BY 1
