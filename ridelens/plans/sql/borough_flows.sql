WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT pz.Borough AS pu_borough, dz.Borough AS do_borough, count(*) AS trips,
       sum(c.total_amount) AS total_amount_sum
FROM clean c
LEFT JOIN taxi_zones pz ON c.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON c.DOLocationID = dz.LocationID
GROUP BY 1, 2
