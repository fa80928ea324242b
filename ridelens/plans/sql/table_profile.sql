WITH cols(position, "column", "type") AS (VALUES
  (1, 'VendorID', 'int'),
  (2, 'tpep_pickup_datetime', 'timestamp_ntz'),
  (3, 'tpep_dropoff_datetime', 'timestamp_ntz'),
  (4, 'passenger_count', 'bigint'),
  (5, 'trip_distance', 'double'),
  (6, 'RatecodeID', 'bigint'),
  (7, 'store_and_fwd_flag', 'string'),
  (8, 'PULocationID', 'int'),
  (9, 'DOLocationID', 'int'),
  (10, 'payment_type', 'bigint'),
  (11, 'fare_amount', 'double'),
  (12, 'extra', 'double'),
  (13, 'mta_tax', 'double'),
  (14, 'tip_amount', 'double'),
  (15, 'tolls_amount', 'double'),
  (16, 'improvement_surcharge', 'double'),
  (17, 'total_amount', 'double'),
  (18, 'congestion_surcharge', 'double'),
  (19, 'Airport_fee', 'double')
), n AS (SELECT count(*) AS "rows" FROM taxi_trips)
SELECT CAST(position AS INTEGER) AS position, "column", "type", "rows" FROM cols, n ORDER BY position
