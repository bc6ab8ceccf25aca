WITH stored AS (
    SELECT *, nullif(regexp_extract(file_name, '^invoice_(O\p{Nd}+)_\p{Nd}{8}\.pdf$', 1), '') = order_id AS agrees
    FROM reconciled_index WHERE status = 'VALID'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY processed_at DESC, archive_path DESC, order_id DESC) = 1
)
SELECT file_name, order_id, archive_path AS current_path, if(agrees, 'MOVE', 'REVIEW') AS action,
       if(agrees, concat_ws('/', 'archive/pdfs', file_name[-12:-9], file_name[-8:-7], order_id, file_name), NULL)
           AS target_path
FROM stored WHERE archive_path LIKE 'quarantine/%'
