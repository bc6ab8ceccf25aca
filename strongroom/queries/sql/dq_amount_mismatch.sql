SELECT * FROM curated_failures WHERE rule_name = 'amount_mismatch'
