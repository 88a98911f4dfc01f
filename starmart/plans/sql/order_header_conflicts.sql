-- Orders whose distinct lines disagree on customer, date or place (NULL is a value).
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) AS rn
        FROM raw_lines
    ) WHERE rn = 1
), per AS (
    SELECT order_id, COUNT(*)::BIGINT AS lines,
           COUNT(DISTINCT ROW(customer_id))::BIGINT AS customers,
           COUNT(DISTINCT ROW(order_date))::BIGINT AS dates,
           COUNT(DISTINCT ROW(ship_city, ship_state, ship_pincode))::BIGINT AS places
    FROM d GROUP BY order_id
)
SELECT * FROM per WHERE customers > 1 OR dates > 1 OR places > 1
