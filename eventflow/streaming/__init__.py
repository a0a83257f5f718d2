"""Structured Streaming jobs: file-replayed or Kafka input, checkpointed folder sinks."""
