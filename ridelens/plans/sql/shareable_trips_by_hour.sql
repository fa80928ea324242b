WITH trips AS (
  SELECT DISTINCT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0 AND tpep_dropoff_datetime >= tpep_pickup_datetime
), near AS (
  SELECT hour(tpep_pickup_datetime) AS pickup_hour,
         COALESCE(tpep_pickup_datetime - lag(tpep_pickup_datetime) OVER zones <= INTERVAL 5 MINUTE, false)
         OR COALESCE(lead(tpep_pickup_datetime) OVER zones - tpep_pickup_datetime <= INTERVAL 5 MINUTE, false) AS shareable
  FROM trips WINDOW zones AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
)
SELECT CAST(pickup_hour AS INTEGER) AS pickup_hour, count(*) AS trips, count(*) FILTER (WHERE shareable) AS shareable,
       floor(count(*) FILTER (WHERE shareable) * 10000.0 / count(*) + 0.5) / 100 AS shareable_pct
FROM near GROUP BY 1
