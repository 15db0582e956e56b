-- Possible returns per store and day.
-- uses: return_lines
SELECT store_id, day, count(*) AS transactions, (-sum(units))::BIGINT AS units,
    (-sum(amount))::DOUBLE AS value
FROM return_lines
GROUP BY ALL
