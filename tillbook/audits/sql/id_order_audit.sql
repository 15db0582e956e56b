-- Where numbers are skipped or dates fall.
-- uses: parsed_transactions
SELECT id_number, lag(id_number) OVER (ORDER BY id_number) AS previous_number,
    id_number - previous_number - 1 AS skipped, min(written_day) AS first_date,
    lag(max(written_day)) OVER (ORDER BY id_number) AS previous_last_date,
    first_date < previous_last_date AS date_falls
FROM parsed_transactions
WHERE id_number IS NOT NULL AND written_day IS NOT NULL
GROUP BY id_number
QUALIFY skipped > 0 OR date_falls
