"""Load monthly taxi trip files exactly once and keep their summaries up to date with Spark."""
