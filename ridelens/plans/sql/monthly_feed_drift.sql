WITH cells AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, u.c AS "column", u.v + 0.0 AS value
  FROM taxi_trips, LATERAL (SELECT unnest([
    {'c': 'VendorID', 'v': CAST(VendorID AS DOUBLE)}, {'c': 'passenger_count', 'v': CAST(passenger_count AS DOUBLE)},
    {'c': 'trip_distance', 'v': trip_distance}, {'c': 'RatecodeID', 'v': CAST(RatecodeID AS DOUBLE)},
    {'c': 'PULocationID', 'v': CAST(PULocationID AS DOUBLE)}, {'c': 'DOLocationID', 'v': CAST(DOLocationID AS DOUBLE)},
    {'c': 'payment_type', 'v': CAST(payment_type AS DOUBLE)}, {'c': 'fare_amount', 'v': fare_amount}, {'c': 'extra', 'v': extra},
    {'c': 'mta_tax', 'v': mta_tax}, {'c': 'tip_amount', 'v': tip_amount}, {'c': 'tolls_amount', 'v': tolls_amount},
    {'c': 'improvement_surcharge', 'v': improvement_surcharge}, {'c': 'total_amount', 'v': total_amount},
    {'c': 'congestion_surcharge', 'v': congestion_surcharge}, {'c': 'Airport_fee', 'v': Airport_fee}]) AS u)
), sides AS (
  SELECT m.month, c."column", c.value, c.month = m.month AS own, count(*) AS n
  FROM cells c JOIN (SELECT DISTINCT month FROM cells) m ON c.month <= m.month GROUP BY ALL
), totals AS (
  SELECT month, "column", coalesce(sum(n) FILTER (own AND value IS NULL), 0) AS own_null, sum(n) FILTER (own) AS own,
         coalesce(sum(n) FILTER (NOT own AND value IS NULL), 0) AS earlier_null, sum(n) FILTER (NOT own) AS earlier
  FROM sides GROUP BY ALL
), sums AS (
  SELECT month, "column", value, coalesce(sum(n) FILTER (own), 0) AS own, coalesce(sum(n) FILTER (NOT own), 0) AS earlier
  FROM sides WHERE value IS NOT NULL GROUP BY ALL
), apart AS (
  SELECT month, "column", abs(sum(own) OVER w / nullif(sum(own) OVER p, 0) - sum(earlier) OVER w / nullif(sum(earlier) OVER p, 0)) AS apart
  FROM sums WINDOW p AS (PARTITION BY month, "column"), w AS (PARTITION BY month, "column" ORDER BY value)
)
SELECT t.month, t."column", round(100.0 * own_null / own, 2) AS null_pct, round(100.0 * earlier_null / earlier, 2) AS earlier_null_pct,
       round(max(apart), 4) AS distance
FROM totals t LEFT JOIN apart a ON a.month = t.month AND a."column" = t."column" GROUP BY ALL
