"""Readers and writers: message logs, Kafka topics and the Parquet layers."""
