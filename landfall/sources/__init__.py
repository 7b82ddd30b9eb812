"""Sources and sinks: files, directories, catalog tables and SQL databases."""
