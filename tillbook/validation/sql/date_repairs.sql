-- For two run dates, each distinct future row with the donor that an as-of join finds for it.
-- uses: parsed_transactions
WITH dated AS (
    SELECT unnest([DATE '2026-09-18', DATE '2027-12-31']) AS as_of, *
    FROM parsed_transactions
    WHERE copy_number = 1 AND type_fault = '' AND written_day IS NOT NULL
), donors AS (
    SELECT as_of, id_number, min(written_day) AS earliest,
        max({'day': written_day, 'id': transaction_id}) AS best,
        lag(max(written_day)) OVER (PARTITION BY as_of ORDER BY id_number) AS previous_day
    FROM dated
    WHERE written_day <= as_of AND id_number IS NOT NULL
    GROUP BY as_of, id_number
)
SELECT future.as_of, future.fields, future.transaction_id, future.written_day AS original_date,
    CASE
        WHEN future.as_of IN (SELECT as_of FROM donors WHERE earliest < previous_day) THEN 'unordered'
        WHEN donors.id_number IS NULL THEN 'no_earlier_id'
        ELSE 'repaired'
    END AS outcome,
    donors.best
FROM (SELECT * FROM dated WHERE written_day > as_of) AS future
ASOF LEFT JOIN donors ON future.as_of = donors.as_of AND future.id_number > donors.id_number
