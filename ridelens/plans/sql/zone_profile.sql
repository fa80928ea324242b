WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT t.PULocationID, COALESCE(z.Zone, 'Unknown') AS Zone, t.trips,
  CAST(round(TRY_CAST(t.trips * 100.0 / sum(t.trips) OVER () AS DECIMAL(28,8)), 2) AS DOUBLE) AS share_pct,
  CAST(round(TRY_CAST(t.f AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_fare, CAST(round(TRY_CAST(t.d AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_distance, CAST(round(TRY_CAST(t.tp AS DECIMAL(28,8)), 2) AS DOUBLE) AS card_tip_pct,
  CAST(round(TRY_CAST(t.card * 100.0 / t.trips AS DECIMAL(28,8)), 2) AS DOUBLE) AS card_share_pct
FROM (SELECT PULocationID, count(*) AS trips, avg(fare_amount) AS f, avg(trip_distance) AS d,
             avg(tip_amount / NULLIF(fare_amount, 0) * 100) FILTER (WHERE payment_type = 1) AS tp,
             count(*) FILTER (WHERE payment_type = 1) AS card
      FROM clean GROUP BY 1) t
LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
