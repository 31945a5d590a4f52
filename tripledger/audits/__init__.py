"""Read-only audits of the source feed and the loaded data."""
