-- Rows written by each of the seven reports over the stored star.
WITH per_month AS (SELECT DISTINCT d.year, d.month FROM fact f JOIN dim_date d ON f.date_key = d.date_key),
month_numbers AS (SELECT DISTINCT month FROM per_month)
SELECT 'category_performance' AS report_name,
       (SELECT COUNT(DISTINCT p.category) FROM fact f JOIN dim_product p ON f.product_key = p.product_key)::BIGINT AS row_count
UNION ALL SELECT 'monthly_revenue', (SELECT COUNT(*) FROM per_month)
UNION ALL SELECT 'product_revenue_rank', LEAST(10, (SELECT COUNT(*) FROM (SELECT DISTINCT p.product_name, p.category FROM fact f JOIN dim_product p ON f.product_key = p.product_key)))
UNION ALL SELECT 'cumulative_revenue', (SELECT COUNT(*) FROM month_numbers)
UNION ALL SELECT 'region_tier_revenue', (SELECT COUNT(*) FROM (SELECT DISTINCT l.region, c.loyalty_tier FROM fact f JOIN dim_location l ON f.location_key = l.location_key JOIN dim_customer c ON f.customer_key = c.customer_key))
UNION ALL SELECT 'product_return_rate', LEAST(8, (SELECT COUNT(DISTINCT p.product_name) FROM fact f JOIN dim_product p ON f.product_key = p.product_key))
UNION ALL SELECT 'monthly_revenue_change', (SELECT COUNT(*) FROM month_numbers)
