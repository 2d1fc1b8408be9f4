"""Readers and writers: Parquet, CSV, SQL scripts, JDBC, the Spark catalog and table stores."""
