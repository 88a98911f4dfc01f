-- Raw rows, distinct lines, accepted and rejected lines and stored revenue per order feed.
WITH raw AS (
    SELECT source, COUNT(*) AS raw_rows, COUNT(DISTINCT (order_id, line_no)) AS distinct_lines
    FROM raw_lines GROUP BY source
), acc AS (
    SELECT source, COUNT(*) AS accepted_lines, SUM(net_revenue) AS net,
           COUNT(*) FILTER (WHERE location_key IS NULL) AS unmatched
    FROM fact GROUP BY source
), rej AS (
    SELECT source, COUNT(*) AS rejected_lines FROM classified WHERE reason IS NOT NULL GROUP BY source
), sources AS (SELECT * FROM (VALUES ('order_lines'), ('order_lines_legacy')) t(source))
SELECT s.source, COALESCE(raw_rows, 0)::BIGINT AS raw_rows,
       COALESCE(distinct_lines, 0)::BIGINT AS distinct_lines,
       COALESCE(accepted_lines, 0)::BIGINT AS accepted_lines,
       COALESCE(rejected_lines, 0)::BIGINT AS rejected_lines,
       COALESCE(ROUND(net, 2), 0)::DOUBLE AS net_revenue,
       COALESCE(unmatched, 0)::BIGINT AS unmatched_place_lines
FROM sources s LEFT JOIN raw USING (source) LEFT JOIN acc USING (source) LEFT JOIN rej USING (source)
