WITH days AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month,
           CAST(floor((epoch_us(arrived_at) - epoch_us(tpep_pickup_datetime)) / 86400000000.0) AS INTEGER) AS days_late
    FROM trip_arrivals
), counts AS (
    SELECT month, days_late, count(*) AS records FROM days GROUP BY month, days_late
)
SELECT month, days_late, records,
       CASE WHEN days_late IS NOT NULL THEN
           100.0 * sum(records) OVER (PARTITION BY month, days_late IS NULL ORDER BY days_late)
           / sum(records) OVER (PARTITION BY month, days_late IS NULL) END AS covered_pct
FROM counts
