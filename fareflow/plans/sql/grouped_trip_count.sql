SELECT PULocationID, count(*) AS num_trips FROM yellow_trip_file GROUP BY PULocationID
