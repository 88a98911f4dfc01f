-- Places that unmatched lines may mean, ignoring case and outer spaces of city and state.
WITH numbered AS (SELECT row_number() OVER (ORDER BY ingested_at, order_id, line_no)::BIGINT AS order_line_id, * FROM fact)
SELECT n.order_line_id, n.ship_city, n.ship_state, n.ship_pincode, count(l.location_key)::BIGINT AS candidates,
       CASE WHEN count(l.location_key) = 1 THEN min(l.location_key) END AS location_key,
       CASE WHEN count(l.location_key) = 1 THEN min(l.region) END AS region
FROM numbered n LEFT JOIN dim_location l
  ON lower(trim(n.ship_city)) = lower(trim(l.city)) AND lower(trim(n.ship_state)) = lower(trim(l.state))
 AND n.ship_pincode IS NOT DISTINCT FROM l.pincode
WHERE n.location_key IS NULL
GROUP BY ALL
