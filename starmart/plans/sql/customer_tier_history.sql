-- Dated versions of each customer's offered loyalty tier.
WITH v AS (
    SELECT DISTINCT customer_id, loyalty_tier, batch_id, row_in_batch, received_at
    FROM customer_feed WHERE customer_id IS NOT NULL AND full_name IS NOT NULL
), s AS (
    SELECT *, LAG(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY batch_id, row_in_batch) AS prev,
           row_number() OVER (PARTITION BY customer_id ORDER BY batch_id, row_in_batch) AS rn
    FROM v
), starts AS (SELECT * FROM s WHERE rn = 1 OR loyalty_tier IS DISTINCT FROM prev)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY batch_id, row_in_batch)::INTEGER AS version,
       loyalty_tier, received_at AS valid_from,
       LEAD(received_at) OVER (PARTITION BY customer_id ORDER BY batch_id, row_in_batch) AS valid_to,
       LEAD(received_at) OVER (PARTITION BY customer_id ORDER BY batch_id, row_in_batch) IS NULL AS is_current
FROM starts
