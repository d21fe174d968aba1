SELECT message_id, sent_at, payload,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN json_valid(payload) THEN 'not_object'
            ELSE 'broken' END AS reason
FROM topic_messages
WHERE message_id NOT IN (SELECT message_id FROM ${decoded})
