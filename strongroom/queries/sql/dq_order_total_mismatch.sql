SELECT * FROM curated_failures WHERE rule_name = 'order_total_mismatch'
