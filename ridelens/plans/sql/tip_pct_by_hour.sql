WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, CAST(round(TRY_CAST(avg(tip_amount / NULLIF(fare_amount, 0) * 100) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_tip_pct
FROM clean WHERE payment_type = 1 GROUP BY 1 ORDER BY 1
