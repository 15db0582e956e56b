-- Why each repeated id repeats.
-- uses: judged_transactions
WITH repeated AS (
    SELECT * FROM judged_transactions QUALIFY count(*) OVER (PARTITION BY transaction_id) > 1
), cells AS (
    SELECT transaction_id, unnest(fields) AS text, generate_subscripts(fields, 1) AS place,
        unnest(['transaction_id', 'sale_date', 'store_id', 'article_id', 'quantity', 'selling_price',
            'currency', 'discount_pct', 'customer_id', 'weather_condition']) AS name
    FROM repeated
), varied AS (
    SELECT transaction_id, list(name ORDER BY place) AS names
    FROM (SELECT transaction_id, place, name FROM cells GROUP BY ALL HAVING count(DISTINCT text) > 1)
    GROUP BY transaction_id
)
SELECT transaction_id, count(*) AS lines, count(DISTINCT fields) AS versions,
    coalesce(names, []) AS differing_columns,
    CASE
        WHEN count(DISTINCT fields) = 1 THEN 'copy'
        WHEN count(DISTINCT fields) = 2 AND names = ['quantity']
            AND count(DISTINCT units) = 2 AND sum(DISTINCT units) = 0 THEN 'sign_flip'
        ELSE 'conflict'
    END AS kind,
    count(*) FILTER (row_fault IS NULL) AS valid_versions
FROM repeated LEFT JOIN varied USING (transaction_id)
GROUP BY transaction_id, names
