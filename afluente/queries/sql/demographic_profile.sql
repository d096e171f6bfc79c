WITH stays AS (
    SELECT DISTINCT * FROM hospital_stays QUALIFY published_at = max(published_at) OVER (PARTITION BY stay_id)
), labelled AS (
    SELECT coalesce(year(admitted_on)::VARCHAR, 'unknown') AS year,
        coalesce(nullif(trim(state, ' '), ''), 'unknown') AS state,
        coalesce(nullif(trim(age_band, ' '), ''), 'unknown') AS age_band,
        coalesce(nullif(upper(trim(sex, ' ')), ''), 'unknown') AS sex,
        urgent, days
    FROM stays
)
SELECT (4 - bit_count(grouping(year, state, age_band, sex)))::INT AS level, year, state, age_band, sex,
    count(*) AS n_stays, count(*) FILTER (urgent) AS n_urgent,
    avg(days) FILTER (days >= 0) AS mean_days, median(days) FILTER (days >= 0) AS median_days
FROM labelled GROUP BY ROLLUP (year, state, age_band, sex)
