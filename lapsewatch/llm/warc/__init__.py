"""Web archive (WARC, ISO 28500) support: record format, Spark data source and page archiving."""
