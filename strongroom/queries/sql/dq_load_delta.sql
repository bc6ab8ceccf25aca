WITH earlier AS (SELECT table_name, rule_name, record_id FROM earlier_failures WHERE record_id IS NOT NULL),
     later AS (SELECT table_name, rule_name, record_id FROM curated_failures WHERE record_id IS NOT NULL)
SELECT *, 'NEW' AS state FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'RESOLVED' FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, 'PERSISTING' FROM (FROM earlier INTERSECT FROM later)
