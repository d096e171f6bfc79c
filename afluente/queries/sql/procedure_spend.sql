WITH spend AS (
    SELECT ref_month, table_code, procedure_code, count(*) AS n_items,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
    FROM stay_items
    WHERE ref_month IS NOT NULL AND table_code IS NOT NULL AND procedure_code IS NOT NULL
    GROUP BY ALL
)
SELECT ref_month, table_code, procedure_code,
    (SELECT term FROM procedure_terms AS t
     WHERE t.table_code = s.table_code AND t.procedure_code = s.procedure_code AND term IS NOT NULL
        AND (valid_from IS NULL OR valid_from <= ref_month) AND (valid_to IS NULL OR ref_month <= valid_to)
     ORDER BY valid_from DESC NULLS LAST, term LIMIT 1) AS term,
    n_items, quantity, amount, rank() OVER (PARTITION BY ref_month ORDER BY amount DESC)::INT AS spend_rank
FROM spend AS s
