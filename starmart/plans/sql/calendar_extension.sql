-- Every day of the default calendar and of the whole years up to the latest real order date.
WITH latest AS (SELECT max(order_date) AS day FROM raw_lines WHERE order_date <= ingested_at::DATE),
days AS (
    SELECT unnest(generate_series(DATE '2021-01-01', greatest(DATE '2024-12-31', make_date(year(day), 12, 31)), INTERVAL 1 DAY))::DATE AS d
    FROM latest
)
SELECT d AS date_key, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, monthname(d) AS month_name,
       week(d)::INTEGER AS week_of_year, day(d)::INTEGER AS day_of_month, dayname(d) AS day_name, (isodow(d) >= 6)::INTEGER AS is_weekend
FROM days
