-- Trade per region and weather, against each store's mean on the same weekday.
-- uses: enrich_sales, validate_transactions
WITH lines AS (
    SELECT s.region, s.store_id, s.day, s.revenue, t.weather_condition
    FROM enrich_sales s JOIN validate_transactions t USING (transaction_id)
),
votes AS (
    SELECT store_id, day, weather_condition, count(*) AS n
    FROM lines WHERE weather_condition != '' GROUP BY ALL
),
winners AS (
    SELECT store_id, day, first(weather_condition ORDER BY n DESC, weather_condition) AS weather
    FROM votes GROUP BY ALL
),
days AS (SELECT region, store_id, day, count(*) AS n, sum(revenue) AS amount FROM lines GROUP BY ALL),
compared AS (
    SELECT *, avg(n) OVER alike AS usual_n, avg(amount) OVER alike AS usual_amount
    FROM days WINDOW alike AS (PARTITION BY store_id, isodow(day))
)
SELECT region, coalesce(weather, '') AS weather, count(*) AS store_days,
    sum(n)::BIGINT AS transactions, sum(amount) AS revenue,
    sum(usual_n) AS expected_transactions, sum(usual_amount) AS expected_revenue,
    sum(amount) / nullif(sum(usual_amount), 0) AS revenue_lift
FROM compared LEFT JOIN winners USING (store_id, day)
GROUP BY ALL
