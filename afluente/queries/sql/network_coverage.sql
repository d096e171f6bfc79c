WITH stays AS (
    SELECT DISTINCT * FROM hospital_stays QUALIFY published_at = max(published_at) OVER (PARTITION BY stay_id)
), covered AS (
    SELECT s.stay_id, s.state, s.city_code,
        count(*) FILTER (p.city_code = s.city_code) > 0 AS in_city, count(p.provider_id) > 0 AS in_state
    FROM stays AS s
    LEFT JOIN plan_providers AS p ON p.plan_id = s.plan_id AND p.state = s.state AND p.provider_id IS NOT NULL
        AND coalesce(linked_on <= admitted_on, true) AND coalesce(unlinked_on > admitted_on, true)
    WHERE s.plan_id IS NOT NULL AND s.state IS NOT NULL AND s.city_code IS NOT NULL AND admitted_on IS NOT NULL
    GROUP BY ALL
)
SELECT state, city_code, count(*) AS n_stays, count(*) FILTER (in_city) AS n_in_city,
    count(*) FILTER (in_state) AS n_in_state, n_in_city / n_stays AS coverage
FROM covered GROUP BY state, city_code
