-- One row per valid request and selected store.
-- uses: judged_requests
SELECT request_id, unnest(selected) AS store_id, days[1] AS first_day, days[2] AS last_day, top_n,
    min_units_for_margin_pct
FROM judged_requests
WHERE status = 'ok'
