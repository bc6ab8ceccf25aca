WITH rules (table_name, rule_name) AS (
    SELECT table_name, 'null_mandatory_field' FROM entities
    UNION ALL VALUES ('orders', 'invalid_customer_fk'), ('orders', 'order_total_mismatch'),
                     ('payments', 'amount_mismatch'), ('pdf_manifest', 'orphan_pdf')
), counted AS (
    SELECT *,
           (SELECT count(*) FROM all_curated WHERE table_name = rules.table_name) AS checked_rows,
           (SELECT count(*) FROM curated_failures
            WHERE table_name = rules.table_name AND rule_name = rules.rule_name) AS failed_rows
    FROM rules
)
SELECT *, (checked_rows - failed_rows) / nullif(checked_rows, 0) AS pass_rate FROM counted
