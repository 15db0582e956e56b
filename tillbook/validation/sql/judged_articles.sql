-- Every raw article row with its first fault, as [rule, reason].
-- uses: parsed_articles
WITH checked AS (
    SELECT *, CASE
        WHEN copy_number > 1 THEN ['EXACT_COPY', 'exact copy of an earlier row']
        WHEN type_fault != '' THEN ['TYPES', type_fault]
        WHEN unit_cost <= 0 THEN ['PURCHASE_PRICE_RANGE',
            'purchase_price must be greater than 0, got ' || unit_cost::DOUBLE]
        WHEN list_price <= 0 THEN ['RECOMMENDED_SELLING_PRICE_RANGE',
            'recommended_selling_price must be greater than 0, got ' || list_price::DOUBLE]
    END AS row_fault
    FROM parsed_articles
)
SELECT *,
    count(*) FILTER (row_fault IS NULL) OVER (PARTITION BY article_id) AS versions,
    coalesce(row_fault, if(versions > 1, ['KEY_CONFLICT',
        printf('article_id ''%s'' appears on %d rows with different values', article_id, versions)
    ], NULL)) AS fault,
    'ARTICLES_' || fault[1] AS rule_id
FROM checked
