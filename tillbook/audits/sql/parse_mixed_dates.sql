-- How each date text is read.
-- uses: parsed_stores, parsed_transactions, parsed_inventory
SELECT table_name, date_text,
    CASE
        WHEN day IS NOT NULL THEN if(day::TEXT = date_text, 'iso', 'day_first')
        ELSE if(date_fault LIKE '%calendar date', 'bad_calendar', 'bad_format')
    END AS outcome,
    day AS parsed_date, count(*) AS lines
FROM (
    SELECT 'stores' AS table_name, opening_date AS date_text, day, date_fault FROM parsed_stores
    UNION ALL SELECT 'pos_transactions', sale_date, written_day, date_fault FROM parsed_transactions
    UNION ALL SELECT 'inventory', snapshot_date, day, date_fault FROM parsed_inventory
)
GROUP BY ALL
