SELECT * FROM reconciled_index
