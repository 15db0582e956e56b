-- What each raw customer id becomes.
-- uses: parsed_transactions
SELECT line.customer_id AS raw_value, if(walk_in, NULL, line.customer_id) AS customer_id,
    count(*) AS lines
FROM parsed_transactions AS line
GROUP BY ALL
