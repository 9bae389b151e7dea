"""Checkpointed streams for Bronze ingestion, vault loading and stateful event aggregation."""
