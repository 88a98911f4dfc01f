-- Catalogue products on no accepted fact line.
SELECT product_key, product_id, product_name, category, unit_cost FROM dim_product
WHERE product_key NOT IN (SELECT product_key FROM fact)
