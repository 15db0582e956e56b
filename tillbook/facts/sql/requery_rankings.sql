-- The six lists per request, from the sale lines.
-- uses: requested_sales
WITH totals AS (
    SELECT request_id, top_n, min_units_for_margin_pct, article_id, sum(quantity)::BIGINT AS units,
        (sum(amount) * 10000000000)::HUGEINT AS revenue_key,
        (sum(amount - outlay) * 10000000000)::HUGEINT AS margin_key
    FROM requested_sales
    GROUP BY ALL
)
SELECT request_id, side || '_by_' || measure AS list_name,
    row_number() OVER (
        PARTITION BY request_id, side, measure
        ORDER BY sign * CASE measure WHEN 'revenue' THEN revenue_key WHEN 'margin_try' THEN margin_key
            ELSE margin_key * 10000000000000000 // nullif(revenue_key, 0) END NULLS LAST,
            revenue_key DESC, article_id
    )::INT AS rank,
    article_id, units, revenue_key / 1e10 AS revenue, margin_key / 1e10 AS gross_margin,
    margin_key / nullif(revenue_key, 0) AS gross_margin_pct
FROM totals,
    (VALUES ('top', -1), ('bottom', 1)) AS sides(side, sign),
    (VALUES ('revenue'), ('margin_try'), ('margin_pct')) AS ranked_by(measure)
WHERE measure != 'margin_pct' OR units >= min_units_for_margin_pct
QUALIFY rank <= top_n
