-- Kept revenue of every order at the end of every month, each compared with the month before.
WITH months AS (
    SELECT DISTINCT date_trunc('month', ingested_at)::DATE AS posted_month
    FROM (SELECT ingested_at FROM fact UNION ALL SELECT ingested_at FROM order_status)
),
messages AS (SELECT DISTINCT event_id, order_id, lower(trim(status)) AS status, refund_amount, occurred_at, ingested_at FROM order_status),
booked AS (
    SELECT posted_month, order_id, SUM(net_revenue) AS booked
    FROM months JOIN fact ON ingested_at < posted_month + INTERVAL 1 MONTH GROUP BY ALL
),
told AS (
    SELECT posted_month, order_id, SUM(refund_amount) FILTER (status = 'refunded') AS refunded,
           arg_max(status, (occurred_at, event_id)) FILTER (status IN ('cancelled', 'reinstated')) AS decided
    FROM months JOIN messages ON ingested_at < posted_month + INTERVAL 1 MONTH GROUP BY ALL
),
kept AS (
    SELECT posted_month, order_id, CASE WHEN decided = 'cancelled' THEN 0 ELSE booked - coalesce(refunded, 0) END AS kept
    FROM booked LEFT JOIN told USING (posted_month, order_id)
),
changes AS (SELECT *, kept - coalesce(lag(kept) OVER (PARTITION BY order_id ORDER BY posted_month), 0) AS change FROM kept),
orders AS (SELECT order_id, arg_min(struct_pack(d := date_key), (ingested_at, line_no)).d AS first_day FROM fact GROUP BY order_id)
SELECT date_trunc('month', first_day)::DATE AS order_month, posted_month, count(*) AS orders, SUM(change)::DECIMAL(28,2) AS amount
FROM changes JOIN orders USING (order_id) WHERE change <> 0 GROUP BY ALL
