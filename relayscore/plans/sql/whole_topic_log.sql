SELECT * FROM car_topic_log
