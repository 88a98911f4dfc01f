-- Lines, units, revenue, discount given and profit per discount level.
SELECT discount_pct, COUNT(*)::BIGINT AS lines, SUM(quantity)::BIGINT AS units,
       ROUND(SUM(gross_revenue), 2)::DOUBLE AS gross_revenue, ROUND(SUM(net_revenue), 2)::DOUBLE AS net_revenue,
       ROUND(SUM(gross_revenue) - SUM(net_revenue), 2)::DOUBLE AS discount_given,
       ROUND(SUM(profit), 2)::DOUBLE AS profit, COUNT(*) FILTER (WHERE profit < 0)::BIGINT AS loss_lines
FROM fact GROUP BY discount_pct
