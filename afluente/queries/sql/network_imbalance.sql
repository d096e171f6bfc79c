WITH stays AS (
    SELECT DISTINCT * FROM hospital_stays QUALIFY published_at = max(published_at) OVER (PARTITION BY stay_id)
), demand AS (
    SELECT operator_id, year(admitted_on)::INT AS year, state, city_code, count(*) AS stays FROM stays
    WHERE operator_id IS NOT NULL AND state IS NOT NULL AND city_code IS NOT NULL AND admitted_on IS NOT NULL
    GROUP BY ALL
), supply AS (
    SELECT operator_id, year, state, city_code, count(DISTINCT provider_id) AS sites
    FROM plan_providers JOIN (SELECT DISTINCT operator_id, year FROM demand) USING (operator_id)
    WHERE state IS NOT NULL AND city_code IS NOT NULL AND coalesce(linked_on < unlinked_on, true)
        AND coalesce(year(linked_on) <= year, true) AND coalesce(unlinked_on > make_date(year, 1, 1), true)
    GROUP BY ALL
), cities AS (
    SELECT operator_id, year, coalesce(stays, 0) AS stays, coalesce(sites, 0) AS sites,
        coalesce(stays, 0) / sum(stays) OVER own AS stay_share,
        coalesce(sites, 0) / nullif(sum(sites) OVER own, 0) AS site_share
    FROM demand FULL JOIN supply USING (operator_id, year, state, city_code)
    WINDOW own AS (PARTITION BY operator_id, year)
)
SELECT operator_id, year, sum(stays)::BIGINT AS n_stays, sum(sites)::BIGINT AS n_sites,
    sum(site_share * site_share) AS concentration, sum(abs(site_share - stay_share)) / 2 AS imbalance
FROM cities GROUP BY ALL
