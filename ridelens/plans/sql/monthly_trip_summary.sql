SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips, count(*) FILTER (WHERE COALESCE(fare_amount > 0, false) AND COALESCE(trip_distance > 0, false) AND COALESCE(passenger_count > 0, false) AND COALESCE(tpep_dropoff_datetime >= tpep_pickup_datetime, false)) AS clean_trips,
  CAST(round(TRY_CAST(avg(fare_amount) FILTER (WHERE COALESCE(fare_amount > 0, false) AND COALESCE(trip_distance > 0, false) AND COALESCE(passenger_count > 0, false) AND COALESCE(tpep_dropoff_datetime >= tpep_pickup_datetime, false)) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_fare,
  CAST(round(TRY_CAST(avg(trip_distance) FILTER (WHERE COALESCE(fare_amount > 0, false) AND COALESCE(trip_distance > 0, false) AND COALESCE(passenger_count > 0, false) AND COALESCE(tpep_dropoff_datetime >= tpep_pickup_datetime, false)) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_distance,
  CAST(round(TRY_CAST(avg(tip_amount / NULLIF(fare_amount, 0) * 100) FILTER (WHERE COALESCE(fare_amount > 0, false) AND COALESCE(trip_distance > 0, false) AND COALESCE(passenger_count > 0, false) AND COALESCE(tpep_dropoff_datetime >= tpep_pickup_datetime, false)) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_tip_pct
FROM taxi_trips GROUP BY 1
