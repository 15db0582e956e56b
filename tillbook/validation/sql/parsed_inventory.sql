-- Every raw stock row as text, with its parsed values and its place among its copies.
SELECT *,
    [snapshot_date, store_id, article_id, opening_stock, received_qty, sold_qty, closing_stock]
        AS fields,
    row_number() OVER (PARTITION BY fields) AS copy_number,
    if(opening_stock SIMILAR TO '\s*[+-]?[0-9]+\s*', try_cast(opening_stock AS BIGINT), NULL) AS opening,
    if(received_qty SIMILAR TO '\s*[+-]?[0-9]+\s*', try_cast(received_qty AS BIGINT), NULL) AS received,
    if(sold_qty SIMILAR TO '\s*[+-]?[0-9]+\s*', try_cast(sold_qty AS BIGINT), NULL) AS sold,
    if(closing_stock SIMILAR TO '\s*[+-]?[0-9]+\s*', try_cast(closing_stock AS BIGINT), NULL) AS closing,
    CASE
        WHEN snapshot_date LIKE '%0000%' THEN NULL
        WHEN snapshot_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(snapshot_date, '%Y-%m-%d')
        WHEN snapshot_date SIMILAR TO '\d\d-\d\d-\d{4}' THEN try_strptime(snapshot_date, '%d-%m-%Y')
    END::DATE AS day,
    concat_ws('; ',
        if(opening IS NULL, printf('opening_stock: cannot parse ''%s''', opening_stock), NULL),
        if(received IS NULL, printf('received_qty: cannot parse ''%s''', received_qty), NULL),
        if(sold IS NULL, printf('sold_qty: cannot parse ''%s''', sold_qty), NULL),
        if(closing IS NULL, printf('closing_stock: cannot parse ''%s''', closing_stock), NULL)
    ) AS type_fault,
    printf('snapshot_date ''%s'' is not %s', snapshot_date,
        if(snapshot_date SIMILAR TO '\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}',
            'a real calendar date', 'YYYY-MM-DD or DD-MM-YYYY')) AS date_fault
FROM (SELECT coalesce(COLUMNS(*), '') FROM inventory)
