WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT z.Borough, count(*) AS trips, sum(c.fare_amount) AS fare_sum,
       sum(c.tip_amount) AS tip_sum, sum(c.total_amount) AS total_sum
FROM clean c LEFT JOIN taxi_zones z ON c.PULocationID = z.LocationID
GROUP BY 1
