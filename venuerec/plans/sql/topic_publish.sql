SELECT dataset AS topic, line || chr(10) AS payload, count(*) AS copies
FROM dump_lines
WHERE line IS NOT NULL
GROUP BY ALL
