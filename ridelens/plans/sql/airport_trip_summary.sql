WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
, airports AS (
  SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports'
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips,
       count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM airports)) AS airport_pickups,
       CAST(round(TRY_CAST(avg(fare_amount) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_fare,
       CAST(round(TRY_CAST(avg(tip_amount / NULLIF(fare_amount, 0) * 100) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_tip_pct,
       CAST(round(TRY_CAST(count(*) FILTER (WHERE RatecodeID = 2) * 100.0 / count(*) AS DECIMAL(28,8)), 2) AS DOUBLE) AS flat_rate_pct
FROM clean
WHERE PULocationID IN (SELECT LocationID FROM airports) OR DOLocationID IN (SELECT LocationID FROM airports)
GROUP BY 1 ORDER BY 1
