-- One row per fix.
-- uses: judged_stores, judged_transactions, judged_inventory
SELECT * FROM (
    SELECT fields, unnest([
        if(walk_in, 'TRANSACTIONS_CUSTOMER_ID_MISSING_SPELLINGS', NULL),
        if(type_fault = '' AND sale_date != written_day::TEXT, 'TRANSACTIONS_DATE_FORMAT', NULL),
        if(repaired, 'TRANSACTIONS_DATE_IN_FUTURE', NULL),
        if(type_fault = '' AND day <= '2026-09-18' AND currency = 'KRS',
            'TRANSACTIONS_KRS_TO_TRY', NULL)
    ]) AS rule_id
    FROM judged_transactions WHERE copy_number = 1
) WHERE rule_id IS NOT NULL
UNION ALL
SELECT fields, 'STORES_OPENING_DATE_FORMAT'
FROM judged_stores WHERE copy_number = 1 AND type_fault = '' AND opening_date != day::TEXT
UNION ALL
SELECT fields, 'INVENTORY_DATE_FORMAT'
FROM judged_inventory WHERE copy_number = 1 AND type_fault = '' AND snapshot_date != day::TEXT
