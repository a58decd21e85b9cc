-- stg_customers: cleaned customer rows, exact repeats collapsed, NULL ids kept.
SELECT DISTINCT
    CAST(customer_id AS BIGINT) AS customer_id,
    trim(name, ' ') AS full_name,
    trim(CAST(marketing_opt_in AS VARCHAR), ' ') AS marketing_opt_in,
    lower(trim(email, ' ')) AS email,
    CAST(signup_date AS DATE) AS signup_date,
    coalesce(trim(country, ' '), 'Unknown') AS country,
    CAST(age AS INTEGER) AS age
FROM raw_customers
