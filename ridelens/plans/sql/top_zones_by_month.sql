WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT t.month, CAST(t.rank AS INTEGER) AS rank, t.PULocationID, COALESCE(z.Zone, 'Unknown') AS Zone, t.trips FROM (
  SELECT month, PULocationID, trips,
         row_number() OVER (PARTITION BY month ORDER BY trips DESC, PULocationID) AS rank
  FROM (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, PULocationID, count(*) AS trips FROM clean GROUP BY 1, 2)
) t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.rank <= 10
