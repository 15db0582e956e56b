-- The keys lost to conflicting versions.
-- uses: judged_rows
SELECT table_name, key_values, count(*) AS versions
FROM judged_rows
WHERE rule_id LIKE '%KEY_CONFLICT'
GROUP BY ALL
