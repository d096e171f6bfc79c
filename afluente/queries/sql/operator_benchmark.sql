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
), ratios AS (
    SELECT operator_id, ref_month, coalesce(modality, 'unknown') AS modality,
        beneficiaries / nullif(n_providers, 0) AS beneficiaries_per_provider,
        (amount * 100)::BIGINT / nullif(beneficiaries::BIGINT * 100, 0) AS amount_per_beneficiary,
        complaints / nullif(beneficiaries, 0) AS complaints_per_beneficiary,
        resolved / nullif(complaints, 0) AS resolved_share
    FROM panel
)
SELECT operator_id, ref_month, indicator, modality, value, count(*) OVER peers AS n_peers,
    median(value) OVER peers AS peer_median, (rank() OVER (peers ORDER BY value))::INT AS peer_rank
FROM (UNPIVOT ratios ON COLUMNS(* EXCLUDE (operator_id, ref_month, modality)) INTO NAME indicator VALUE value)
WINDOW peers AS (PARTITION BY modality, ref_month, indicator)
