-- Products whose cumulative share before them is below 80 percent of net revenue.
WITH per AS (
    SELECT p.product_key, p.product_id, p.category, SUM(f.net_revenue) AS rev
    FROM fact f JOIN dim_product p ON f.product_key = p.product_key
    GROUP BY p.product_key, p.product_id, p.category
), c AS (
    SELECT *, SUM(rev) OVER (ORDER BY rev DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum,
           row_number() OVER (ORDER BY rev DESC, product_id) AS position,
           SUM(rev) OVER () AS total FROM per
)
SELECT product_key, product_id, category, ROUND(rev, 2)::DOUBLE AS net_revenue, position::BIGINT AS position,
       ROUND(CAST(cum AS DECIMAL(38,12)) * 100 / total, 3)::DOUBLE AS cum_share_pct
FROM c WHERE (cum - rev) * 100 < 80 * total
