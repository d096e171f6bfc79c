WITH items AS (
    SELECT * REPLACE (date_trunc('month', ref_month)::DATE AS ref_month) FROM stay_items
    WHERE state IS NOT NULL AND ref_month IS NOT NULL
), calendar AS (
    SELECT state,
        unnest((SELECT generate_series(min(ref_month), max(ref_month), INTERVAL 1 MONTH) FROM items))::DATE AS ref_month
    FROM (SELECT DISTINCT state FROM items)
), counted AS (
    SELECT state, ref_month, count(published_at) AS n_items,
        count(stay_id || table_code || procedure_code || quantity || amount) AS n_complete,
        min(published_at)::DATE AS first_published
    FROM calendar LEFT JOIN items USING (state, ref_month) GROUP BY ALL
)
SELECT state, ref_month, n_items, n_complete,
    (n_items - lag(n_items) OVER by_month) / nullif(lag(n_items) OVER by_month, 0) AS volume_change,
    (first_published - last_day(ref_month))::INT AS delay_days
FROM counted WINDOW by_month AS (PARTITION BY state ORDER BY ref_month)
