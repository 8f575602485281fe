WITH
-- include _green_window
, ev AS (SELECT event_ts AS t, PULocationID, total_amount FROM green_good),
flagged AS (
  SELECT *, CASE WHEN t <= lag(t) OVER (ORDER BY t) + INTERVAL 300 SECOND THEN 0 ELSE 1 END AS new_session
  FROM ev
),
numbered AS (
  SELECT *, sum(new_session) OVER (ORDER BY t) AS sid FROM flagged
),
bounded AS (
  SELECT *, min(t) OVER (PARTITION BY sid) AS window_start,
            max(t) OVER (PARTITION BY sid) + INTERVAL 300 SECOND AS window_end
  FROM numbered
)
SELECT window_start, window_end, PULocationID, count(*) AS num_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM bounded
WHERE window_end <= (SELECT max(t) - INTERVAL 5 SECOND FROM ev)
GROUP BY ALL
