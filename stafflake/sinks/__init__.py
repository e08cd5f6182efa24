"""Writers for Parquet directories, the Spark catalog, relational databases and JSON files."""
