WITH children AS (
    SELECT 'item_stay' AS link, stay_id::VARCHAR AS key, stay_id IN (SELECT stay_id FROM hospital_stays) AS known
    FROM stay_items
    UNION ALL
    SELECT 'item_term', length(table_code) || ':' || table_code || procedure_code, EXISTS (
        FROM procedure_terms AS t WHERE t.table_code = i.table_code AND t.procedure_code = i.procedure_code)
    FROM stay_items AS i
    UNION ALL
    SELECT 'stay_plan', plan_id, plan_id IN (SELECT plan_id FROM plan_providers) FROM hospital_stays
    UNION ALL
    SELECT 'stay_operator', operator_id, operator_id IN (SELECT operator_id FROM operator_months) FROM hospital_stays
    UNION ALL
    SELECT 'adjustment_plan', plan_id, plan_id IN (SELECT plan_id FROM plan_providers) FROM price_adjustments
)
SELECT link, count(*) AS n_rows, count(*) - count(key) AS n_null, count(key) FILTER (known) AS n_matched,
    count(key) FILTER (known IS NOT true) AS n_orphans, count(DISTINCT key) FILTER (known IS NOT true) AS n_orphan_keys
FROM children GROUP BY link
