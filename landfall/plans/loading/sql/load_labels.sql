-- uses: clean_labels
SELECT * FROM clean_labels
