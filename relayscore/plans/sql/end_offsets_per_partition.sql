SELECT "partition", min("offset") AS earliest, max("offset") + 1 AS latest, count(*) AS n_messages
FROM car_topic_log
GROUP BY "partition"
