-- What each rule did, without its free-text description.
-- uses: rule_order, applied_fixes, judged_rows, review_issues
SELECT *,
    (SELECT count(*) FROM applied_fixes WHERE rule_id = rule_order.rule_id) AS fixed,
    (SELECT count(*) FROM judged_rows WHERE rule_id = rule_order.rule_id) AS rejected,
    (SELECT count(*) FROM review_issues WHERE rule_id = rule_order.rule_id) AS flagged
FROM rule_order
