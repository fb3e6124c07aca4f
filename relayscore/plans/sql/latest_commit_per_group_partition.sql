SELECT group_id, topic, "partition", "offset", committed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, "offset" DESC) AS rn
  FROM consumer_commits)
WHERE rn = 1
