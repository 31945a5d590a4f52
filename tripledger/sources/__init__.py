"""Sources and sinks for trip data: monthly files, Parquet tables and JDBC databases."""
