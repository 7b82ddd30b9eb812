"""Web archives: write pages as WARC files, read them back, and index their captures by URL."""
