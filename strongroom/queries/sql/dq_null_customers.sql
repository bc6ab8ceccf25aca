SELECT * FROM curated_failures WHERE rule_name = 'null_mandatory_field' AND table_name = 'customers'
