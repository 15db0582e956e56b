-- Cost of goods sold and stock value per store and snapshot date.
-- uses: judged_inventory
SELECT store_id, day AS week, sum(unit_cost::DECIMAL(38, 6) * sold)::DOUBLE AS cogs,
    sum(unit_cost::DECIMAL(38, 6) * (opening + closing) * 0.5)::DOUBLE AS inventory_value
FROM judged_inventory
WHERE fault IS NULL
GROUP BY ALL
