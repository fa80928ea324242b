SELECT 'VendorID' AS "column", count(*) FILTER (WHERE VendorID IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'tpep_pickup_datetime' AS "column", count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'tpep_dropoff_datetime' AS "column", count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'passenger_count' AS "column", count(*) FILTER (WHERE passenger_count IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'trip_distance' AS "column", count(*) FILTER (WHERE trip_distance IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'RatecodeID' AS "column", count(*) FILTER (WHERE RatecodeID IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'store_and_fwd_flag' AS "column", count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'PULocationID' AS "column", count(*) FILTER (WHERE PULocationID IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'DOLocationID' AS "column", count(*) FILTER (WHERE DOLocationID IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'payment_type' AS "column", count(*) FILTER (WHERE payment_type IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'fare_amount' AS "column", count(*) FILTER (WHERE fare_amount IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'extra' AS "column", count(*) FILTER (WHERE extra IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'mta_tax' AS "column", count(*) FILTER (WHERE mta_tax IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'tip_amount' AS "column", count(*) FILTER (WHERE tip_amount IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'tolls_amount' AS "column", count(*) FILTER (WHERE tolls_amount IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'improvement_surcharge' AS "column", count(*) FILTER (WHERE improvement_surcharge IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'total_amount' AS "column", count(*) FILTER (WHERE total_amount IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'congestion_surcharge' AS "column", count(*) FILTER (WHERE congestion_surcharge IS NULL) AS nulls FROM taxi_trips
UNION ALL
SELECT 'Airport_fee' AS "column", count(*) FILTER (WHERE Airport_fee IS NULL) AS nulls FROM taxi_trips
