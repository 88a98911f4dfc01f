-- Customers whose every fact line dates from 2021 or 2022 lose their personal data.
WITH ordering AS (
    SELECT customer_key, count(*) = count(*) FILTER (date_key BETWEEN DATE '2021-01-01' AND DATE '2022-12-31') AS dormant
    FROM fact GROUP BY customer_key
)
SELECT customer_key, customer_id, CASE WHEN dormant THEN 'erased' ELSE full_name END AS full_name, CASE WHEN dormant THEN NULL ELSE email END AS email,
       CASE WHEN dormant THEN NULL ELSE age_group END AS age_group, CASE WHEN dormant THEN NULL ELSE gender END AS gender, loyalty_tier
FROM dim_customer LEFT JOIN ordering USING (customer_key)
