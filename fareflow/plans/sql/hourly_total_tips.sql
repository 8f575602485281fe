WITH
-- include _green_window
, wm AS (SELECT max(event_ts) - INTERVAL 5 SECOND AS w FROM green_good),
hourly AS (
  SELECT date_trunc('hour', event_ts) AS window_start, tip_amount FROM green_good
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_tip
FROM hourly
WHERE window_start + INTERVAL 1 HOUR <= (SELECT w FROM wm)
GROUP BY window_start
