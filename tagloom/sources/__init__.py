"""Job sources and sinks: Parquet directories, databases, Kafka topics and CSV files."""
