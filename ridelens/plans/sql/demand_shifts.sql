WITH trips AS (
  SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS day FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0 AND tpep_dropoff_datetime >= tpep_pickup_datetime
    AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), daily AS (
  SELECT z.PULocationID, d.t, (SELECT count(*) FROM trips x WHERE x.PULocationID = z.PULocationID AND x.day = DATE '2025-01-01' + d.t - 1) AS n
  FROM (SELECT DISTINCT PULocationID FROM trips) z CROSS JOIN (SELECT unnest(range(1, 366))::INTEGER AS t) d
), sums AS (
  SELECT *, sum(n) OVER (PARTITION BY PULocationID ORDER BY t) AS upto, sum(n) OVER (PARTITION BY PULocationID) AS total,
         stddev_pop(n) OVER (PARTITION BY PULocationID) AS s
  FROM daily
), best AS (
  SELECT *, abs(365 * upto - t * total) AS d FROM sums WHERE t < 365
  QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY abs(365 * upto - t * total) DESC, t) = 1
)
SELECT PULocationID, DATE '2025-01-01' + t AS shift_day, upto / t AS before, (total - upto) / (365 - t) AS after,
       CASE WHEN s > 0 THEN d / (365 * s * sqrt(365)) ELSE 0 END AS score,
       CASE WHEN s > 0 THEN d / (365 * s * sqrt(365)) ELSE 0 END > 1.63 AS shifted
FROM best
