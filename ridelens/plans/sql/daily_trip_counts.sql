WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, strftime(tpep_pickup_datetime, '%a') AS pickup_day, count(*) AS trips
FROM clean GROUP BY 1, 2 ORDER BY 1
