-- Each category's share of net revenue and its margin.
WITH per AS (
    SELECT p.category, SUM(f.net_revenue) AS net, SUM(f.profit) AS profit
    FROM fact f JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.category
)
SELECT category, ROUND(net, 2)::DOUBLE AS net_revenue,
       ROUND(CAST(net AS DECIMAL(38,12)) * 100 / SUM(net) OVER (), 2)::DOUBLE AS revenue_share_pct,
       ROUND(profit, 2)::DOUBLE AS profit,
       ROUND(CAST(profit AS DECIMAL(38,12)) * 100 / NULLIF(net, 0), 2)::DOUBLE AS margin_pct
FROM per
