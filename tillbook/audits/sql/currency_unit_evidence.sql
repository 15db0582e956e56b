-- Median prices per article in both currencies.
-- uses: parsed_transactions
SELECT article_id,
    count(*) FILTER (currency = 'TRY') AS try_lines, count(*) FILTER (currency = 'KRS') AS krs_lines,
    median(price::DOUBLE) FILTER (currency = 'TRY') AS try_median,
    median(price::DOUBLE) FILTER (currency = 'KRS') AS krs_median,
    krs_median / try_median AS ratio
FROM parsed_transactions
WHERE copy_number = 1 AND price > 0
GROUP BY article_id
HAVING try_lines > 0 AND krs_lines > 0
