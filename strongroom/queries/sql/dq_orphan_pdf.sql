SELECT * FROM curated_failures WHERE rule_name = 'orphan_pdf'
