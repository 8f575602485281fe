SELECT PULocationID,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_tip
FROM yellow_trip_file GROUP BY PULocationID
