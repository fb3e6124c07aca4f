SELECT "partition", "offset", CAST(octet_length(value) AS INTEGER) AS n_bytes
FROM car_topic_log
WHERE value IS NOT NULL AND try(decode(value)) IS NULL
