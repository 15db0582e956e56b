-- Closing stock against the opening stock seven days later.
-- uses: validate_inventory
SELECT store_id, count(gap) AS pairs, count(*) FILTER (gap = 0) AS matching_pairs,
    coalesce(sum(gap), 0)::BIGINT AS net_gap, coalesce(sum(abs(gap)), 0)::BIGINT AS absolute_gap,
    matching_pairs / nullif(pairs, 0) AS match_rate
FROM (
    SELECT earlier.store_id, later.opening_stock - earlier.closing_stock AS gap
    FROM validate_inventory AS earlier
    LEFT JOIN validate_inventory AS later ON later.store_id = earlier.store_id
        AND later.article_id = earlier.article_id AND later.snapshot_date = earlier.snapshot_date + 7
)
GROUP BY store_id
