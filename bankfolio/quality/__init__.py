"""Data quality reports for the feeds, including issues that the document jobs would mask."""
