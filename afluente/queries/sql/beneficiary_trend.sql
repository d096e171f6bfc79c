WITH months AS (
    SELECT DISTINCT * FROM operator_months
    QUALIFY published_at = max(published_at) OVER (PARTITION BY operator_id, ref_month)
)
SELECT now.operator_id, now.ref_month, now.beneficiaries,
    now.beneficiaries::BIGINT - month_ago.beneficiaries AS month_change,
    (now.beneficiaries::BIGINT - year_ago.beneficiaries) / nullif(year_ago.beneficiaries, 0) AS year_growth,
    now.beneficiaries / nullif(sum(now.beneficiaries) OVER (PARTITION BY now.ref_month), 0) AS market_share
FROM months AS now
LEFT JOIN months AS month_ago
    ON month_ago.operator_id = now.operator_id AND month_ago.ref_month = now.ref_month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.operator_id = now.operator_id AND year_ago.ref_month = now.ref_month - INTERVAL 12 MONTH
