WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT c.PULocationID, COALESCE(z.Zone, 'Unknown') AS Zone, z.Borough FROM clean c LEFT JOIN taxi_zones z ON c.PULocationID = z.LocationID
