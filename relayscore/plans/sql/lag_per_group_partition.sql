WITH ends AS (
  SELECT "partition", min("offset") AS earliest, max("offset") + 1 AS end_offset
  FROM car_topic_log GROUP BY "partition"),
groups AS (SELECT DISTINCT group_id FROM consumer_commits),
latest AS (
  SELECT group_id, "partition", "offset" AS committed
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, "offset" DESC) AS rn
    FROM consumer_commits WHERE topic = 'vehicle_registrations')
  WHERE rn = 1)
SELECT g.group_id, e."partition", l.committed, e.end_offset,
       e.end_offset - coalesce(l.committed, e.earliest) AS lag
FROM groups g JOIN ends e ON TRUE
LEFT JOIN latest l ON l.group_id = g.group_id AND l."partition" = e."partition"
