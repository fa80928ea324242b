WITH keyed AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, abs(fare_amount) AS a_fare_amount, abs(extra) AS a_extra, abs(mta_tax) AS a_mta_tax, abs(tip_amount) AS a_tip_amount, abs(tolls_amount) AS a_tolls_amount, abs(improvement_surcharge) AS a_improvement_surcharge, abs(total_amount) AS a_total_amount, abs(congestion_surcharge) AS a_congestion_surcharge, abs(Airport_fee) AS a_Airport_fee,
         COALESCE(total_amount < 0, false) AND payment_type IN (3, 4) AS reversal,
         COALESCE(total_amount >= 0, false) AS original
  FROM taxi_trips
), per_trip AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, a_fare_amount, a_extra, a_mta_tax, a_tip_amount, a_tolls_amount, a_improvement_surcharge, a_total_amount, a_congestion_surcharge, a_Airport_fee, count(*) FILTER (WHERE original) AS orig, count(*) FILTER (WHERE reversal) AS rev
  FROM keyed GROUP BY ALL
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, CAST(sum(rev) AS BIGINT) AS reversals,
       CAST(sum(least(orig, rev)) AS BIGINT) AS matched, sum(rev * a_fare_amount) AS reversed_fare
FROM per_trip WHERE rev > 0
GROUP BY 1 ORDER BY 1
