-- dim_customer after incremental batch loads equals one load of the whole feed.
SELECT customer_key, customer_id, full_name, email, age_group, gender, loyalty_tier FROM dim_customer
