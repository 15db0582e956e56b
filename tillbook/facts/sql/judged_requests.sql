-- Each request with its status, its dates and the list of the stores that it selects.
-- uses: validate_stores
WITH known AS (
    SELECT coalesce(list(store_id), []) AS ids, coalesce(list(region), []) AS names FROM validate_stores
), filled AS (
    SELECT request_id, date_from, date_to, coalesce(top_n, 10) AS top_n,
        coalesce(min_units_for_margin_pct, 20) AS min_units_for_margin_pct,
        [coalesce(item, '') FOR item IN coalesce(store_ids, [])] AS asked_stores,
        [coalesce(item, '') FOR item IN coalesce(regions, [])] AS asked_regions
    FROM report_requests
), examined AS (
    SELECT filled.*,
        [item FOR item IN asked_stores IF NOT list_contains(ids, item)][1] AS stray_store,
        [item FOR item IN asked_regions IF NOT list_contains(names, item)][1] AS stray_region,
        [
            if(text SIMILAR TO '\d{4}-\d\d-\d\d' AND text NOT LIKE '0000%', try_cast(text AS DATE), NULL)
            FOR text IN [coalesce(date_from, '0001-01-01'), coalesce(date_to, '9999-12-31')]
        ] AS days,
        (
            SELECT coalesce(list(store_id), []) FROM validate_stores
            WHERE (asked_stores = [] OR list_contains(asked_stores, store_id))
                AND (asked_regions = [] OR list_contains(asked_regions, region))
        ) AS selected
    FROM filled, known
)
SELECT *, CASE
    WHEN days[1] IS NULL OR days[2] IS NULL THEN 'bad_date'
    WHEN top_n < 1 OR min_units_for_margin_pct < 0 THEN 'bad_setting'
    WHEN days[1] > days[2] THEN 'bad_range'
    WHEN stray_store IS NOT NULL THEN 'unknown_store'
    WHEN stray_region IS NOT NULL THEN 'unknown_region'
    ELSE 'ok'
END AS status
FROM examined
