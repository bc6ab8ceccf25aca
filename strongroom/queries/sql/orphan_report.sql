SELECT file_name, order_id, archive_path, run_id, processed_at, DATE '2024-06-30' - processed_at::DATE AS age_days
FROM reconciled_index WHERE status = 'ORPHAN'
