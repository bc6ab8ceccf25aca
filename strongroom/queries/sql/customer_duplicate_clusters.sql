WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(email) AS contact FROM curated_customers WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM curated_customers WHERE length(digits) >= 7
), personal AS (
    FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM curated_customers
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach JOIN personal AS own ON own.customer_id = reach.reached JOIN personal AS other USING (contact)
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY customer_id
