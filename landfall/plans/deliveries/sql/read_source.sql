-- uses: reconcile_loads
SELECT source, rows_read AS row_count FROM reconcile_loads
