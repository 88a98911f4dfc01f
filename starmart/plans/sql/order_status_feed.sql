-- Revenue kept by each order after its latest cancellation or reinstatement and its refunds.
WITH messages AS (SELECT DISTINCT event_id, order_id, lower(trim(status)) AS status, refund_amount, occurred_at FROM order_status),
decided AS (
    SELECT order_id, status = 'cancelled' AS is_cancelled FROM messages WHERE status IN ('cancelled', 'reinstated')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY occurred_at DESC, event_id DESC) = 1
),
refunds AS (SELECT order_id, SUM(refund_amount) AS refunded FROM messages WHERE status = 'refunded' GROUP BY order_id),
booked AS (SELECT order_id, SUM(net_revenue)::DECIMAL(28,2) AS booked_revenue FROM fact GROUP BY order_id),
netted AS (
    SELECT order_id, booked_revenue, coalesce(is_cancelled, false) AS is_cancelled, coalesce(refunded, 0)::DECIMAL(28,2) AS refunded
    FROM booked LEFT JOIN decided USING (order_id) LEFT JOIN refunds USING (order_id)
)
SELECT *, CASE WHEN is_cancelled THEN 0 ELSE booked_revenue - refunded END::DECIMAL(28,2) AS kept_revenue FROM netted
