-- Every raw store row as text, with its parsed values and its place among its copies.
SELECT *,
    [store_id, store_name, city, region, store_type, opening_date, area_sqft] AS fields,
    row_number() OVER (PARTITION BY fields) AS copy_number,
    if(area_sqft SIMILAR TO '\s*[+-]?[0-9]+\s*', try_cast(area_sqft AS BIGINT), NULL) AS area,
    CASE
        WHEN opening_date LIKE '%0000%' THEN NULL
        WHEN opening_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(opening_date, '%Y-%m-%d')
        WHEN opening_date SIMILAR TO '\d\d-\d\d-\d{4}' THEN try_strptime(opening_date, '%d-%m-%Y')
    END::DATE AS day,
    if(area IS NULL, printf('area_sqft: cannot parse ''%s''', area_sqft), '') AS type_fault,
    printf('opening_date ''%s'' is not %s', opening_date,
        if(opening_date SIMILAR TO '\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}',
            'a real calendar date', 'YYYY-MM-DD or DD-MM-YYYY')) AS date_fault
FROM (SELECT coalesce(COLUMNS(*), '') FROM stores)
