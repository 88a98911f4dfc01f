-- dim_customer: first valid feed row per customer_id, keys in (batch_id, row_in_batch) order.
SELECT customer_key, customer_id, full_name, email, age_group, gender, loyalty_tier FROM dim_customer
