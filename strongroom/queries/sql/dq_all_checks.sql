SELECT * FROM curated_failures
