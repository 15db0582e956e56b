-- The whole weeks of the winter range.
-- uses: validate_inventory
SELECT snapshot_date AS week, snapshot_date + 6 AS week_end, count(DISTINCT store_id) AS stores,
    count(*) AS snapshots
FROM validate_inventory
WHERE snapshot_date BETWEEN '2024-12-04' AND '2025-01-25'
GROUP BY snapshot_date
