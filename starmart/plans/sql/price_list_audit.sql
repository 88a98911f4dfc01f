-- Lines outside the regular price list of their day, each compared with every entry of its product.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY ingested_at, order_id, line_no)::BIGINT AS order_line_id, product_id, date_key, unit_price FROM fact
),
entries AS (SELECT DISTINCT * FROM price_list),
matched AS (
    SELECT n.*, count(e.entry_id) AS valid,
           count(*) FILTER (e.promotion IS NULL AND unit_price BETWEEN e.min_price AND e.max_price) AS regular,
           min(e.entry_id) FILTER (e.promotion IS NOT NULL AND unit_price BETWEEN e.min_price AND e.max_price) AS admitting
    FROM numbered n LEFT JOIN entries e
      ON e.product_id = n.product_id AND n.date_key >= e.valid_from AND n.date_key <= coalesce(e.valid_to, DATE '9999-12-31')
    GROUP BY ALL
)
SELECT order_line_id, m.product_id, date_key, unit_price,
       CASE WHEN admitting IS NOT NULL THEN 'promotion' WHEN valid = 0 THEN 'unlisted' ELSE 'error' END AS verdict, e.promotion
FROM matched m LEFT JOIN entries e ON e.entry_id = m.admitting
WHERE regular = 0
