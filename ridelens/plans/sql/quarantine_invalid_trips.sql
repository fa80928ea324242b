SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
  CAST(CASE WHEN NOT COALESCE(fare_amount > 0, false) THEN 1 WHEN NOT COALESCE(trip_distance > 0, false) THEN 2 WHEN NOT COALESCE(passenger_count > 0, false) THEN 3 WHEN NOT COALESCE(tpep_dropoff_datetime >= tpep_pickup_datetime, false) THEN 4 END AS INTEGER) AS failed_rule,
  CASE WHEN NOT COALESCE(fare_amount > 0, false) THEN (fare_amount > 0) IS NULL WHEN NOT COALESCE(trip_distance > 0, false) THEN (trip_distance > 0) IS NULL WHEN NOT COALESCE(passenger_count > 0, false) THEN (passenger_count > 0) IS NULL WHEN NOT COALESCE(tpep_dropoff_datetime >= tpep_pickup_datetime, false) THEN (tpep_dropoff_datetime >= tpep_pickup_datetime) IS NULL END AS failed_on_null
FROM taxi_trips
