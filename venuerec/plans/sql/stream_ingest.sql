SELECT * EXCLUDE (sent_at) FROM ${decoded}
