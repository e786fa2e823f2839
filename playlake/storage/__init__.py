"""Storage for job outputs: Parquet tables and the cluster's shared working directory."""
