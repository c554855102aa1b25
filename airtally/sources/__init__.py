"""Input and output for Parquet directories, CSV and text files, and JDBC."""
