SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(passenger_count AS BIGINT) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
  CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID,
  CAST(DOLocationID AS BIGINT) AS DOLocationID, CAST(payment_type AS BIGINT) AS payment_type,
  CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(extra AS DOUBLE) AS extra, CAST(mta_tax AS DOUBLE) AS mta_tax,
  CAST(tip_amount AS DOUBLE) AS tip_amount, CAST(tolls_amount AS DOUBLE) AS tolls_amount,
  CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge, CAST(total_amount AS DOUBLE) AS total_amount,
  CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge, CAST(Airport_fee AS DOUBLE) AS Airport_fee
FROM taxi_trips
