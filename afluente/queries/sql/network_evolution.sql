WITH dated AS (
    SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS ref_month
    FROM plan_providers WHERE operator_id IS NOT NULL AND provider_id IS NOT NULL
), members AS (
    SELECT operator_id, coalesce(state, 'unknown') AS state, coalesce(provider_type, 'unknown') AS provider_type,
        ref_month, provider_id,
        bool_or(coalesce(linked_on <= ref_month, true) AND coalesce(unlinked_on > ref_month, true)) AS is_in,
        bool_or(coalesce(linked_on <= ref_month - INTERVAL 1 MONTH, true)
            AND coalesce(unlinked_on > ref_month - INTERVAL 1 MONTH, true)) AS was_in
    FROM dated GROUP BY 1, 2, 3, 4, 5
)
SELECT operator_id, state, provider_type, ref_month, count(*) FILTER (is_in) AS n_providers,
    count(*) FILTER (is_in AND NOT was_in) AS n_entered, count(*) FILTER (was_in AND NOT is_in) AS n_left
FROM members WHERE is_in OR was_in GROUP BY ALL
