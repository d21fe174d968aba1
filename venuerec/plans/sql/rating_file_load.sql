WITH parsed AS (
    SELECT *,
           TRY_CAST(split_part(line, '::', 1) AS INTEGER) AS u, TRY_CAST(split_part(line, '::', 2) AS INTEGER) AS i,
           TRY_CAST(split_part(line, '::', 3) AS DOUBLE) AS r, TRY_CAST(split_part(line, '::', 4) AS BIGINT) AS ms,
           coalesce(u IS NOT NULL AND i IS NOT NULL AND CASE dataset
               WHEN 'rating' THEN
                   regexp_full_match(line, '-?[0-9]+::-?[0-9]+::-?[0-9]+([.][0-9]+)?::-?[0-9]+') AND ms IS NOT NULL
               WHEN 'candidate' THEN regexp_full_match(line, '-?[0-9]+::-?[0-9]+::-?[0-9]+([.][0-9]+)?')
           END, false) AS is_valid
    FROM rating_lines
)
SELECT line_id, dataset, is_valid AS valid, if(is_valid, u, NULL) AS user_no, if(is_valid, i, NULL) AS item_no,
       if(is_valid, r, NULL) AS rating, if(is_valid, ms, NULL) AS rated_ms
FROM parsed
