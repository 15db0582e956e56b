-- Every raw store row with its first fault, as [rule, reason].
-- uses: parsed_stores
WITH checked AS (
    SELECT *, CASE
        WHEN copy_number > 1 THEN ['EXACT_COPY', 'exact copy of an earlier row']
        WHEN type_fault != '' THEN ['TYPES', type_fault]
        WHEN day IS NULL THEN ['OPENING_DATE_FORMAT', date_fault]
        WHEN area <= 0 THEN ['AREA_SQFT_RANGE', 'area_sqft must be greater than 0, got ' || area]
        WHEN store_type NOT IN ('Express', 'Hypermarket', 'Supermarket') THEN ['STORE_TYPE_VALUE',
            printf('store_type ''%s'' is not one of: Express, Hypermarket, Supermarket', store_type)]
    END AS row_fault
    FROM parsed_stores
)
SELECT *,
    count(*) FILTER (row_fault IS NULL) OVER (PARTITION BY store_id) AS versions,
    coalesce(row_fault, if(versions > 1, ['KEY_CONFLICT',
        printf('store_id ''%s'' appears on %d rows with different values', store_id, versions)
    ], NULL)) AS fault,
    'STORES_' || fault[1] AS rule_id
FROM checked
