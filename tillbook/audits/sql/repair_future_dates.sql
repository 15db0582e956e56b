-- What becomes of each future-dated row.
-- uses: date_repairs
SELECT as_of, transaction_id, original_date, outcome,
    if(outcome = 'repaired', best.day, NULL) AS repaired_date,
    if(outcome = 'repaired', best.id, NULL) AS donor_id
FROM date_repairs
