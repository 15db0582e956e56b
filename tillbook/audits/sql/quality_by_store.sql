-- What became of each raw store id's transactions.
-- uses: judged_transactions, applied_fixes, rule_order
WITH main AS (
    SELECT store_id, rule_id AS main_rule_id
    FROM judged_transactions JOIN rule_order USING (rule_id)
    GROUP BY store_id, rule_id, position
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, position) = 1
)
SELECT store_id, known_store, count(*) AS raw, count(*) - count(fault) AS clean,
    count(fault) AS rejected,
    count(*) FILTER (copy_number = 1 AND fields IN (SELECT fields FROM applied_fixes)) AS fixed_rows,
    count(*) FILTER (repaired OR fault IS NULL AND far_from_list_price) AS flagged_rows,
    rejected / raw AS reject_rate, main_rule_id
FROM judged_transactions LEFT JOIN main USING (store_id)
GROUP BY store_id, known_store, main_rule_id
