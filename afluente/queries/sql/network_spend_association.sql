WITH months AS (
    SELECT DISTINCT * FROM operator_months
    QUALIFY published_at = max(published_at) OVER (PARTITION BY operator_id, ref_month)
), stays AS (
    SELECT DISTINCT * FROM hospital_stays QUALIFY published_at = max(published_at) OVER (PARTITION BY stay_id)
), billed AS (
    SELECT operator_id, date_trunc('month', admitted_on) AS month,
        count(DISTINCT stay_id) AS n_stays, sum(amount) AS amount
    FROM stays LEFT JOIN stay_items USING (stay_id) GROUP BY ALL
), panel AS (
    SELECT m.*, coalesce(n_stays, 0) AS n_stays, coalesce(amount, 0)::DECIMAL(22, 2) AS amount,
        (SELECT count(DISTINCT provider_id) FROM plan_providers AS p
         WHERE p.operator_id = m.operator_id
            AND coalesce(linked_on <= ref_month, true) AND coalesce(unlinked_on > ref_month, true)) AS n_providers
    FROM months AS m
    LEFT JOIN billed AS b ON b.operator_id = m.operator_id AND b.month = date_trunc('month', ref_month)
), points AS (
    SELECT ref_month, ln(n_providers / beneficiaries) AS x, ln(amount / beneficiaries) AS y
    FROM panel WHERE beneficiaries > 0 AND n_providers > 0 AND amount > 0
)
SELECT ref_month, count(*) AS n_operators,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM points GROUP BY ref_month
