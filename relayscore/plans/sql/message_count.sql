SELECT count(*) AS n FROM car_topic_log
