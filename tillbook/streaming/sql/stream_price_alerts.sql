-- Seven-day windows with a price outlier.
-- uses: routed_transactions
SELECT store_id, window_start, count(*) AS lines, count(*) FILTER (far_from_list_price) AS outliers,
    outliers / lines AS outlier_share
FROM (
    SELECT store_id, far_from_list_price, written_day - unnest(range(7))::INT AS window_start
    FROM routed_transactions WHERE accepted
)
GROUP BY store_id, window_start
HAVING outliers > 0
