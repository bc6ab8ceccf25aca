SELECT * FROM file_verdicts
