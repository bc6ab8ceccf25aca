SELECT *, CASE WHEN last_used >= TIMESTAMP '2024-04-02' THEN 'KEEP' WHEN role = 'SUPERSEDED' THEN 'EXPIRE'
               ELSE 'COLD' END AS action
FROM (
    SELECT path, size_bytes,
           CASE WHEN path IN (SELECT archive_path FROM stored_documents) THEN 'CURRENT'
                WHEN string_split(path, '/')[-1] IN (
                    SELECT file_name FROM stored_documents WHERE archive_path IN (SELECT path FROM stored_objects))
                THEN 'SUPERSEDED' ELSE 'OTHER' END AS role,
           greatest(stored_at, (SELECT max(requested_at) FROM retrieval_requests JOIN stored_documents USING (order_id)
                                WHERE archive_path = file.path)) AS last_used
    FROM stored_objects AS file)
