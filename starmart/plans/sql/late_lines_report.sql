-- Distinct lines per order month and arrival delay band.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) AS rn
        FROM raw_lines
    ) WHERE rn = 1 AND order_date IS NOT NULL
), delays AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           (ingested_at::DATE - order_date)::INTEGER AS delay_days FROM d
)
SELECT order_month,
       CASE WHEN delay_days < 0 THEN 'before_order' WHEN delay_days = 0 THEN 'same_day'
            WHEN delay_days = 1 THEN 'next_day' WHEN delay_days <= 7 THEN 'late_2_7'
            WHEN delay_days <= 30 THEN 'late_8_30' ELSE 'late_31_plus' END AS band,
       COUNT(*)::BIGINT AS lines, MAX(delay_days)::INTEGER AS max_delay_days
FROM delays GROUP BY ALL
