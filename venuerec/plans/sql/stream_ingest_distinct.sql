SELECT DISTINCT * EXCLUDE (message_id, sent_at) FROM ${decoded}
