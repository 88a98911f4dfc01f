-- Every product with lines ranked by net revenue overall and within its category.
WITH per AS (
    SELECT p.product_key, p.product_id, p.product_name, p.category, SUM(f.net_revenue) AS rev,
           SUM(f.quantity)::BIGINT AS units
    FROM fact f JOIN dim_product p ON f.product_key = p.product_key
    GROUP BY p.product_key, p.product_id, p.product_name, p.category
)
SELECT product_key, product_id, product_name, category, ROUND(rev, 2)::DOUBLE AS net_revenue, units,
       (RANK() OVER (ORDER BY rev DESC))::INTEGER AS overall_rank,
       (RANK() OVER (PARTITION BY category ORDER BY rev DESC))::INTEGER AS rank_in_category
FROM per
