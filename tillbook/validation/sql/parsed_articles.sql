-- Every raw article row as text, with its parsed values and its place among its copies.
SELECT *,
    [article_id, article_name, category, sub_category, brand, purchase_price,
        recommended_selling_price] AS fields,
    row_number() OVER (PARTITION BY fields) AS copy_number,
    if(purchase_price SIMILAR TO '[\s0-9eE.+-]+' AND isfinite(try_cast(purchase_price AS DOUBLE)),
        try_cast(purchase_price AS DECIMAL(18, 6)), NULL) AS unit_cost,
    if(recommended_selling_price SIMILAR TO '[\s0-9eE.+-]+'
            AND isfinite(try_cast(recommended_selling_price AS DOUBLE)),
        try_cast(recommended_selling_price AS DECIMAL(18, 6)), NULL) AS list_price,
    concat_ws('; ',
        if(unit_cost IS NULL, printf('purchase_price: cannot parse ''%s''', purchase_price), NULL),
        if(list_price IS NULL,
            printf('recommended_selling_price: cannot parse ''%s''', recommended_selling_price),
            NULL)
    ) AS type_fault
FROM (SELECT coalesce(COLUMNS(*), '') FROM articles)
