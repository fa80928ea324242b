WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT t.PULocationID, COALESCE(pz.Zone, 'Unknown') AS pu_zone, t.DOLocationID,
       COALESCE(dz.Zone, 'Unknown') AS do_zone, t.trips
FROM (SELECT PULocationID, DOLocationID, count(*) AS trips FROM clean GROUP BY 1, 2
      ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 20) t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
ORDER BY t.trips DESC, t.PULocationID, t.DOLocationID
