"""Named jobs built from the raw tables, the end-to-end refresh, and SQL stating expected results for tests."""
