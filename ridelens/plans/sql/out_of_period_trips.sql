SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips FROM taxi_trips
WHERE tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
   OR tpep_pickup_datetime >= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY 1
