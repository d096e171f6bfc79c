SELECT state, ref_month, count(*) AS n_items, count(*) FILTER (published_at::DATE > ref_month + 90) AS n_late,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount, coalesce(sum(paid), 0)::DECIMAL(22, 2) AS paid,
    max(published_at) AS last_published
FROM stay_items GROUP BY state, ref_month
