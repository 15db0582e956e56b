-- The total of the possible returns.
-- uses: return_lines
SELECT count(*) AS transactions, coalesce(-sum(units), 0)::BIGINT AS units,
    coalesce(-sum(amount), 0)::DOUBLE AS value
FROM return_lines
