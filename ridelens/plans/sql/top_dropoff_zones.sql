WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT t.DOLocationID, COALESCE(z.Zone, 'Unknown') AS Zone, z.Borough, t.trips
FROM (SELECT DOLocationID, count(*) AS trips FROM clean GROUP BY 1 ORDER BY trips DESC, DOLocationID LIMIT 10) t
LEFT JOIN taxi_zones z ON t.DOLocationID = z.LocationID
ORDER BY t.trips DESC, t.DOLocationID
