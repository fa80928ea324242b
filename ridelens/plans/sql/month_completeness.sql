WITH counts AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS day,
         greatest(0, CAST(arrived_at AS DATE) - CAST(tpep_pickup_datetime AS DATE)) AS age, count(*) AS n
  FROM trip_arrivals
  WHERE arrived_at IS NOT NULL AND tpep_pickup_datetime >= DATE '2025-01-01' AND tpep_pickup_datetime < DATE '2026-01-01'
  GROUP BY ALL
), ages AS (
  SELECT unnest(range(0, 365)) AS age
), grid AS (
  SELECT d.day, a.age, coalesce(sum(c.n), 0) AS n
  FROM (SELECT DISTINCT day FROM counts) d CROSS JOIN ages a LEFT JOIN counts c ON c.day = d.day AND c.age <= a.age
  GROUP BY ALL
), growth AS (
  SELECT a.age, CASE WHEN sum(a.n) > 0 THEN sum(b.n) / sum(a.n) ELSE 1 END AS growth
  FROM grid a JOIN grid b ON a.day = b.day AND b.age = a.age + 1
  WHERE a.day + CAST(a.age + 1 AS INTEGER) < DATE '2026-01-01' GROUP BY a.age
), dates AS (
  SELECT g.day, g.n AS received,
         g.n * coalesce((SELECT product(growth) FROM growth w WHERE w.age >= g.age), 1) AS expected
  FROM grid g WHERE g.age = DATE '2026-01-01' - g.day - 1
)
SELECT strftime(d.day, '%Y-%m') AS month, CAST(sum(d.received) AS BIGINT) AS received, sum(d.expected) AS expected,
       CAST(sum(f.n) AS BIGINT) AS final
FROM dates d JOIN (SELECT day, sum(n) AS n FROM counts GROUP BY day) f ON f.day = d.day GROUP BY month
