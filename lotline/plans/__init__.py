"""End-to-end jobs: the batch listings ETL and the per-file ETL of upload ingestion."""
