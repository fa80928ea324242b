WITH clean AS (
  SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime >= tpep_pickup_datetime
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM clean
