WITH used AS (
  SELECT PULocationID AS location_id, 1 AS p, 0 AS d FROM taxi_trips WHERE PULocationID IS NOT NULL
  UNION ALL
  SELECT DOLocationID, 0, 1 FROM taxi_trips WHERE DOLocationID IS NOT NULL
), per_id AS (
  SELECT location_id, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs FROM used GROUP BY 1
), lookup AS (
  SELECT LocationID, bool_or(Zone IS NOT NULL AND Zone <> 'N/A') AS named FROM taxi_zones GROUP BY 1
)
SELECT CAST(u.location_id AS INTEGER) AS location_id, l.LocationID IS NOT NULL AS in_lookup, u.pickups, u.dropoffs
FROM per_id u LEFT JOIN lookup l ON u.location_id = l.LocationID
WHERE NOT COALESCE(l.named, false)
