-- Share of each first-month cohort active in each later month.
WITH m AS (
    SELECT DISTINCT f.customer_key, date_trunc('month', f.date_key)::DATE AS ms
    FROM fact f JOIN dim_date d ON f.date_key = d.date_key WHERE f.customer_key IS NOT NULL
), fm AS (SELECT *, MIN(ms) OVER (PARTITION BY customer_key) AS cohort FROM m),
a AS (
    SELECT cohort, ((year(ms) - year(cohort)) * 12 + month(ms) - month(cohort))::INTEGER AS months_since,
           COUNT(*) AS active FROM fm GROUP BY 1, 2
)
SELECT a.cohort AS cohort_month, a.months_since, s.active::BIGINT AS cohort_size,
       a.active::BIGINT AS active_customers,
       ROUND(CAST(a.active AS DECIMAL(38,12)) * 100 / s.active, 2)::DOUBLE AS retention_pct
FROM a JOIN a s ON s.cohort = a.cohort AND s.months_since = 0
