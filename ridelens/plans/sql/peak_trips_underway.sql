WITH trips AS (
  SELECT DISTINCT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0 AND tpep_dropoff_datetime >= tpep_pickup_datetime
), changes AS (
  SELECT moment, sum(change) AS change FROM (
    SELECT tpep_pickup_datetime AS moment, 1 AS change FROM trips
    UNION ALL SELECT tpep_dropoff_datetime, -1 FROM trips) GROUP BY moment
), levels AS (
  SELECT moment, sum(change) OVER (ORDER BY moment) AS underway FROM changes
), midnights AS (
  SELECT unnest(generate_series(date_trunc('day', min(moment)), max(moment), INTERVAL 1 DAY)) AS moment FROM levels
), moments AS (
  SELECT moment, underway FROM levels
  UNION SELECT m.moment, l.underway FROM midnights m ASOF JOIN levels l ON m.moment >= l.moment
)
SELECT CAST(moment AS DATE) AS day, CAST(underway AS BIGINT) AS peak, moment AS peak_at FROM moments
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY underway DESC, moment) = 1 AND underway > 0
