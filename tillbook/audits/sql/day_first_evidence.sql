-- Which part of a year-last date is the day, per store.
-- uses: parsed_transactions
SELECT store_id, count(*) AS lines,
    count(*) FILTER (try_cast(sale_date[1:2] AS INT) > 12) AS first_above_12,
    count(*) FILTER (try_cast(sale_date[4:5] AS INT) > 12) AS second_above_12,
    if(first_above_12 > 0, if(second_above_12 > 0, 'mixed', 'day_first'),
        if(second_above_12 > 0, 'month_first', 'ambiguous')) AS verdict
FROM parsed_transactions
WHERE sale_date SIMILAR TO '\d\d-\d\d-\d{4}'
GROUP BY store_id
