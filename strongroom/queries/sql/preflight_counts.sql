SELECT *, CASE 0 WHEN order_rows THEN 'NO_ORDERS' WHEN manifest_rows THEN 'NO_MANIFEST'
                 WHEN objects THEN 'NO_OBJECTS' ELSE 'READY' END AS outcome
FROM (SELECT (SELECT count(*) FROM curated_orders) AS order_rows,
             (SELECT count(*) FROM curated_pdf_manifest) AS manifest_rows,
             (SELECT count(*) FROM landing_objects WHERE path LIKE 'landing/pdfs/%') AS objects)
