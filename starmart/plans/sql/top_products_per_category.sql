-- Products ranked at most 5 within their category, ties at the cut included.
SELECT category, rank_in_category, product_key, product_id, product_name, net_revenue FROM (
    SELECT p.category, (RANK() OVER (PARTITION BY p.category ORDER BY SUM(f.net_revenue) DESC))::INTEGER AS rank_in_category,
           p.product_key, p.product_id, p.product_name, ROUND(SUM(f.net_revenue), 2)::DOUBLE AS net_revenue
    FROM fact f JOIN dim_product p ON f.product_key = p.product_key
    GROUP BY p.product_key, p.product_id, p.product_name, p.category
) WHERE rank_in_category <= 5
