SELECT file_name FROM stored_documents
