WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT PULocationID, DOLocationID, count(*) AS trips, CAST(round(TRY_CAST(avg(fare_amount) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_fare FROM clean GROUP BY 1, 2
