WITH pos AS (
  SELECT "partition", "offset" AS position
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY "partition" ORDER BY committed_at DESC, "offset" DESC) AS rn
    FROM consumer_commits
    WHERE group_id = 'console-consumer-15074' AND topic = 'vehicle_registrations')
  WHERE rn = 1)
SELECT m.*
FROM car_topic_log m LEFT JOIN pos p ON p."partition" = m."partition"
WHERE m."offset" >= coalesce(p.position, 0)
