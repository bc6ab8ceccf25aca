SELECT * FROM curated_failures WHERE rule_name = 'invalid_customer_fk'
