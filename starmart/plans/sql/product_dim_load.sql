-- dim_product: first valid feed row per product_id, keys in (batch_id, row_in_batch) order.
SELECT product_key, product_id, product_name, category, sub_category, brand, unit_cost FROM dim_product
