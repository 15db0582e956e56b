-- Every raw transaction row as text, with its parsed values and its place among its copies.
SELECT *,
    [transaction_id, sale_date, store_id, article_id, quantity, selling_price, currency,
        discount_pct, customer_id, weather_condition] AS fields,
    row_number() OVER (PARTITION BY fields) AS copy_number,
    try_cast(regexp_extract(transaction_id, '[0-9]+$') AS BIGINT) AS id_number,
    if(quantity SIMILAR TO '\s*[+-]?[0-9]+\s*', try_cast(quantity AS BIGINT), NULL) AS units,
    if(selling_price SIMILAR TO '[\s0-9eE.+-]+' AND isfinite(try_cast(selling_price AS DOUBLE)),
        try_cast(selling_price AS DECIMAL(16, 4)), NULL) AS price,
    if(discount_pct SIMILAR TO '[\s0-9eE.+-]+' AND isfinite(try_cast(discount_pct AS DOUBLE)),
        try_cast(discount_pct AS DECIMAL(8, 2)), NULL) AS discount,
    CASE
        WHEN sale_date LIKE '%0000%' THEN NULL
        WHEN sale_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(sale_date, '%Y-%m-%d')
        WHEN sale_date SIMILAR TO '\d\d-\d\d-\d{4}' THEN try_strptime(sale_date, '%d-%m-%Y')
    END::DATE AS written_day,
    upper(regexp_replace(customer_id, '^[\pZ\s\v\x85]+|[\pZ\s\v\x85]+$', '', 'g'))
        IN ('', 'N/A', 'NA', 'NULL', 'NONE') AS walk_in,
    CASE currency WHEN 'TRY' THEN price WHEN 'KRS' THEN price * 0.01 END AS lira,
    lira::DECIMAL(38, 6) * units * (100 - discount) * 0.01 AS amount,
    concat_ws('; ',
        if(units IS NULL, printf('quantity: cannot parse ''%s''', quantity), NULL),
        if(price IS NULL, printf('selling_price: cannot parse ''%s''', selling_price), NULL),
        if(discount IS NULL, printf('discount_pct: cannot parse ''%s''', discount_pct), NULL)
    ) AS type_fault,
    printf('sale_date ''%s'' is not %s', sale_date,
        if(sale_date SIMILAR TO '\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}',
            'a real calendar date', 'YYYY-MM-DD or DD-MM-YYYY')) AS date_fault
FROM (SELECT coalesce(COLUMNS(*), '') FROM pos_transactions)
