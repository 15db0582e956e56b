-- Completeness and spread of every raw column. A weightless row keeps empty tables in the result.
WITH blank AS (SELECT 0 AS weight), cells AS (
    SELECT 'stores' AS table_name, *
    FROM (SELECT *, 1 AS weight FROM stores UNION ALL BY NAME FROM blank)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'articles', *
    FROM (SELECT *, 1 AS weight FROM articles UNION ALL BY NAME FROM blank)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'pos_transactions', *
    FROM (SELECT *, 1 AS weight FROM pos_transactions UNION ALL BY NAME FROM blank)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'inventory', *
    FROM (SELECT *, 1 AS weight FROM inventory UNION ALL BY NAME FROM blank)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE weight)))
), counted AS (
    SELECT table_name, column_name, text, sum(weight)::BIGINT AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
    sum(if(text IS NULL, n, 0))::BIGINT AS null_values,
    sum(if(text = '', n, 0))::BIGINT AS empty_values,
    count(*) FILTER (text != '') AS distinct_values,
    coalesce(max(length(text)), 0)::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text != '') AS top_value,
    max(if(text != '', n, 0)) AS top_lines
FROM counted
GROUP BY ALL
