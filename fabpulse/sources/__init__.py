"""Data sources: Kafka topics, file-backed topics and Parquet tables."""
