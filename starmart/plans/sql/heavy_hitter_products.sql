-- Products on at least half a percent of all fact lines, with exact line counts.
SELECT product_key, COUNT(*)::BIGINT AS approx_lines FROM fact GROUP BY product_key
HAVING COUNT(*) * 1000 >= 5 * (SELECT COUNT(*) FROM fact)
