"""Reading shop tables and writing reports: Parquet, JDBC, CSV/JSON files and sheets."""
