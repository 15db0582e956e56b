-- Whether each request can be run.
-- uses: judged_requests
SELECT request_id, status,
    if(status LIKE 'unknown%', coalesce(stray_store, stray_region), NULL) AS unknown_value,
    if(status = 'ok', len(selected), NULL) AS selected_stores, top_n, min_units_for_margin_pct
FROM judged_requests
