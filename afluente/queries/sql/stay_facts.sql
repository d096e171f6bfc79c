WITH stays AS (
    SELECT DISTINCT * FROM hospital_stays QUALIFY published_at = max(published_at) OVER (PARTITION BY stay_id)
), billed AS (
    SELECT stay_id, count(*) AS n_items, sum(amount) AS amount, sum(paid) AS paid,
        count(DISTINCT (table_code, procedure_code))
            FILTER (table_code IS NOT NULL AND procedure_code IS NOT NULL) AS n_procedures
    FROM stay_items GROUP BY stay_id
), dearest AS (
    SELECT stay_id, table_code, procedure_code FROM stay_items
    WHERE table_code IS NOT NULL AND procedure_code IS NOT NULL AND amount IS NOT NULL
    GROUP BY stay_id, table_code, procedure_code
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY sum(amount) DESC, table_code, procedure_code) = 1
)
SELECT stay_id, operator_id, state, admitted_on, days,
    coalesce(n_items, 0) AS n_items, coalesce(n_procedures, 0) AS n_procedures,
    coalesce(amount, 0)::DECIMAL(22, 2) AS amount, coalesce(paid, 0)::DECIMAL(22, 2) AS paid,
    table_code AS main_table, procedure_code AS main_procedure
FROM stays LEFT JOIN billed USING (stay_id) LEFT JOIN dearest USING (stay_id)
