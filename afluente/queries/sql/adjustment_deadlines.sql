WITH notices AS (
    SELECT DISTINCT *, (date_trunc('quarter', applied_on + INTERVAL 1 MONTH) - INTERVAL 1 MONTH)::DATE AS quarter_start,
        (quarter_start + INTERVAL 4 MONTH)::DATE - 1 AS deadline
    FROM price_adjustments WHERE operator_id IS NOT NULL AND applied_on IS NOT NULL
)
SELECT operator_id, quarter_start, deadline, count(*) AS n_notices,
    count(*) FILTER (reported_on > deadline) AS n_late, count(*) FILTER (reported_on IS NULL) AS n_unreported,
    (sum("percent" * beneficiaries) FILTER (beneficiaries > 0))::DOUBLE
        / sum(beneficiaries) FILTER (beneficiaries > 0 AND "percent" IS NOT NULL) AS mean_percent
FROM notices GROUP BY ALL
