-- The star derived from the raw feeds, as common table expressions for DuckDB.
-- Dimensions: first valid feed row per natural key by (batch_id, row_in_batch),
-- keys numbered in that order. Facts: earliest-ingested copy per
-- (order_id, line_no), keys resolved by exact match, rejected lines removed,
-- amounts rounded half-up to cents from the rounded previous amount.
dim_customer AS (
    SELECT row_number() OVER (ORDER BY batch_id, row_in_batch)::BIGINT AS customer_key,
           customer_id, full_name, email, age_group, gender, loyalty_tier,
           batch_id, row_in_batch
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id, row_in_batch) AS rn
        FROM customer_feed
        WHERE customer_id IS NOT NULL AND full_name IS NOT NULL
    ) WHERE rn = 1
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY batch_id, row_in_batch)::BIGINT AS product_key,
           product_id, product_name, category, sub_category, brand, unit_cost,
           batch_id, row_in_batch
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_id, row_in_batch) AS rn
        FROM product_feed
        WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
          AND unit_cost IS NOT NULL
    ) WHERE rn = 1
),
dim_location AS (
    SELECT row_number() OVER (ORDER BY batch_id, row_in_batch)::BIGINT AS location_key,
           city, state, region, pincode, batch_id, row_in_batch
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city, state, pincode ORDER BY batch_id, row_in_batch) AS rn
        FROM ship_locations
        WHERE city IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL
    ) WHERE rn = 1
),
dim_date AS (
    SELECT d::DATE AS date_key,
           year(d)::INTEGER AS year,
           quarter(d)::INTEGER AS quarter,
           month(d)::INTEGER AS month,
           monthname(d) AS month_name,
           week(d)::INTEGER AS week_of_year,
           day(d)::INTEGER AS day_of_month,
           dayname(d) AS day_name,
           CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
    FROM generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS t(d)
),
raw_lines AS (
    SELECT order_id, line_no, customer_id, product_id, order_date, ship_city, ship_state,
           ship_pincode, quantity, unit_price, discount_pct, is_returned, ingested_at,
           'order_lines' AS source
    FROM order_lines
    UNION ALL
    SELECT order_id, line_no, customer_id, product_id, order_date, ship_city, ship_state,
           ship_pincode, quantity, unit_price, 0.00::DECIMAL(5,2), 0, ingested_at,
           'order_lines_legacy'
    FROM order_lines_legacy
),
distinct_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) AS rn
        FROM raw_lines
    ) WHERE rn = 1
),
classified AS (
    SELECT l.*, c.customer_key, p.product_key, p.unit_cost, loc.location_key,
           CASE WHEN l.quantity IS NULL THEN 'null_quantity'
                WHEN l.unit_price IS NULL THEN 'null_unit_price'
                WHEN l.discount_pct IS NULL AND l.source = 'order_lines' THEN 'null_discount'
                WHEN l.customer_id IS NULL THEN 'null_customer'
                WHEN c.customer_key IS NULL THEN 'unknown_customer'
                WHEN l.product_id IS NULL THEN 'null_product'
                WHEN p.product_key IS NULL THEN 'unknown_product'
           END AS reason
    FROM distinct_lines l
    LEFT JOIN dim_customer c ON l.customer_id = c.customer_id
    LEFT JOIN dim_product p ON l.product_id = p.product_id
    LEFT JOIN dim_location loc
      ON l.ship_city = loc.city AND l.ship_state = loc.state
     AND l.ship_pincode IS NOT DISTINCT FROM loc.pincode
),
priced AS (
    SELECT *, ROUND(quantity * unit_price, 2)::DECIMAL(18,2) AS gross_revenue
    FROM classified WHERE reason IS NULL
),
discounted AS (
    SELECT *, ROUND(gross_revenue * (1 - discount_pct), 2)::DECIMAL(18,2) AS net_revenue
    FROM priced
),
fact AS (
    SELECT *, order_date AS date_key,
           ROUND(net_revenue - quantity * unit_cost, 2)::DECIMAL(18,2) AS profit
    FROM discounted
)
