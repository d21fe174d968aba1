SELECT user_id, business_id,
       CAST(dense_rank() OVER (ORDER BY user_id) AS INTEGER) AS user_no,
       CAST(dense_rank() OVER (ORDER BY business_id) AS INTEGER) AS item_no,
       stars
FROM ${ratings}
