-- Line return rate per (ship-to region, year).
SELECT l.region, d.year, COUNT(*)::BIGINT AS total_lines,
       COUNT(*) FILTER (WHERE f.is_returned = 1)::BIGINT AS returned_lines,
       ((2000 * COUNT(*) FILTER (WHERE f.is_returned = 1) + COUNT(*)) // (2 * COUNT(*))) / 10 AS return_rate_pct
FROM fact f JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_date d ON f.date_key = d.date_key GROUP BY l.region, d.year
