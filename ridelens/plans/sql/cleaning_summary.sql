WITH t AS (
  SELECT count(*) AS rows_before, count(*) FILTER (WHERE COALESCE(fare_amount > 0, false) AND COALESCE(trip_distance > 0, false) AND COALESCE(passenger_count > 0, false) AND COALESCE(tpep_dropoff_datetime >= tpep_pickup_datetime, false)) AS rows_after FROM taxi_trips
)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed,
       CAST(round(TRY_CAST((rows_before - rows_after) * 100.0 / NULLIF(rows_before, 0) AS DECIMAL(28,8)), 1) AS DOUBLE) AS removed_pct
FROM t
