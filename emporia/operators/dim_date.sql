-- dim_date: one row per day from the first order day to 365 days past 2025-01-01, exclusive.
-- uses: stg_orders
WITH bounds AS (
    SELECT min(CAST(ordered_at AS DATE)) AS start_day, DATE '2025-01-01' + INTERVAL 365 DAY AS end_day
    FROM stg_orders
),
days AS (
    SELECT CAST(d AS DATE) AS date_id
    FROM bounds, range(CAST(start_day AS TIMESTAMP), CAST(end_day AS TIMESTAMP), INTERVAL 1 DAY) t(d)
    WHERE start_day < end_day
)
SELECT
    date_id,
    CAST(year(date_id) AS INTEGER) AS calender_year,
    CAST(quarter(date_id) AS INTEGER) AS calender_quarter,
    CAST(month(date_id) AS INTEGER) AS month_number,
    monthname(date_id) AS month_name,
    CAST(dayofweek(date_id) + 1 AS INTEGER) AS day_of_week_number,
    dayname(date_id) AS day_of_week_name,
    CASE WHEN dayofweek(date_id) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS is_weekend
FROM days
