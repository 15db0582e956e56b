-- The clean stores.
-- uses: judged_stores
SELECT store_id, store_name, city, region, store_type, day AS opening_date, area AS area_sqft,
    day > DATE '2026-09-18' AS opens_in_future
FROM judged_stores
WHERE fault IS NULL
