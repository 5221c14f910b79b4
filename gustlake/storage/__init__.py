"""Storage layer: file system locations, stored schemas, Parquet tables and their catalog names."""
