"""Writers: Parquet snapshots and samples, CSV exports, catalog tables and versioned outputs."""
