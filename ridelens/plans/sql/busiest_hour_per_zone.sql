WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT PULocationID, pickup_hour AS peak_hour, trips AS peak_trips, CAST(zone_trips AS BIGINT) AS zone_trips FROM (
  SELECT PULocationID, pickup_hour, trips, sum(trips) OVER (PARTITION BY PULocationID) AS zone_trips,
         row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, pickup_hour) AS rn
  FROM (SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips FROM clean GROUP BY 1, 2)
) WHERE rn = 1
