WITH live_orders AS (SELECT DISTINCT * FROM order_headers WHERE deleted_at IS NULL),
a AS (
  SELECT DISTINCT company_id, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month
  FROM live_orders WHERE company_id IS NOT NULL
),
f AS (SELECT company_id, min(month) AS cohort_month FROM a GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (
  SELECT f.cohort_month,
         CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER) AS months_since,
         count(*) AS companies
  FROM a JOIN f USING (company_id) GROUP BY 1, 2
)
SELECT g.cohort_month, months_since, companies, cohort_size,
       CAST((2 * companies * 10000 + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10000 AS retention
FROM g JOIN sizes USING (cohort_month)
