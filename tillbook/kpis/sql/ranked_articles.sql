-- The six lists of the chain (without a store) and of each store.
-- uses: sales_totals
SELECT store_id, side || '_by_' || measure AS list_name, article_id, measures,
    row_number() OVER (
        PARTITION BY store_id, side, measure
        ORDER BY sign * CASE measure WHEN 'revenue' THEN revenue_key WHEN 'margin_try' THEN margin_key
            ELSE share_key::DECIMAL(38, 10) END NULLS LAST, revenue_key DESC, article_id
    )::INT AS rank
FROM sales_totals,
    (VALUES ('top', -1), ('bottom', 1)) AS sides(side, sign),
    (VALUES ('revenue'), ('margin_try'), ('margin_pct')) AS ranked_by(measure)
WHERE grain IN ('article', 'store+article') AND (measure != 'margin_pct' OR measures.units >= 20)
QUALIFY rank <= 10
