-- Sales far from their article's mean price.
-- uses: validate_transactions
SELECT transaction_id, article_id, selling_price,
    avg(selling_price) OVER article AS mean_price,
    stddev_samp(selling_price) OVER article AS price_stddev,
    (selling_price - mean_price) / nullif(price_stddev, 0) AS z_score
FROM validate_transactions
WINDOW article AS (PARTITION BY article_id)
QUALIFY round(abs(z_score), 10) > 3
