-- Each negative line with its customer's latest purchase.
-- uses: return_lines, exact_sales
SELECT back.transaction_id AS return_id, back.day AS return_date, back.store_id, back.article_id,
    -back.units AS units, sale.transaction_id AS sale_id, (back.day - sale.day)::INT AS days_since_sale
FROM return_lines AS back
LEFT JOIN exact_sales AS sale ON sale.store_id = back.store_id AND sale.article_id = back.article_id
    AND sale.customer_id = back.customer_id AND sale.day <= back.day
WHERE back.units < 0
QUALIFY row_number() OVER (PARTITION BY back.fields ORDER BY sale.day DESC, sale.transaction_id DESC) = 1
