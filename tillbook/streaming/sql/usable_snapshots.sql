-- Stock rows that pass the rules that judge a single row.
-- uses: judged_inventory
SELECT * FROM judged_inventory
WHERE type_fault = '' AND day IS NOT NULL AND least(opening, received, sold, closing) >= 0
    AND known_store AND unit_cost IS NOT NULL
