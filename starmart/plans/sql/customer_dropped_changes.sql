-- Attribute values later valid customer feed rows offered but the load ignored.
WITH v AS (
    SELECT DISTINCT * FROM customer_feed WHERE customer_id IS NOT NULL AND full_name IS NOT NULL
), later AS (
    SELECT v.*, d.full_name AS s_full_name, d.email AS s_email, d.age_group AS s_age_group,
           d.gender AS s_gender, d.loyalty_tier AS s_loyalty_tier
    FROM v JOIN dim_customer d ON v.customer_id = d.customer_id
    WHERE (v.batch_id, v.row_in_batch) <> (d.batch_id, d.row_in_batch)
), u AS (
    SELECT customer_id, 'full_name' AS attribute, s_full_name AS stored_value, full_name AS offered_value, batch_id, row_in_batch FROM later
    UNION ALL SELECT customer_id, 'email', s_email, email, batch_id, row_in_batch FROM later
    UNION ALL SELECT customer_id, 'age_group', s_age_group, age_group, batch_id, row_in_batch FROM later
    UNION ALL SELECT customer_id, 'gender', s_gender, gender, batch_id, row_in_batch FROM later
    UNION ALL SELECT customer_id, 'loyalty_tier', s_loyalty_tier, loyalty_tier, batch_id, row_in_batch FROM later
)
SELECT * FROM u WHERE stored_value IS DISTINCT FROM offered_value
