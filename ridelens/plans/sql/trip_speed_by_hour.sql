WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       CAST(round(TRY_CAST(avg(trip_distance / (date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 / 60.0)) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_mph,
       CAST(round(TRY_CAST(sum(trip_distance) / NULLIF(sum((date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 / 60.0)), 0) AS DECIMAL(28,8)), 2) AS DOUBLE) AS overall_mph
FROM clean WHERE tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY 1 ORDER BY 1
