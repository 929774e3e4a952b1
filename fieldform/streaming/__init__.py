"""Structured Streaming jobs over arriving submissions: ingestion with quarantine, per-enumerator
daily counts that accept late rows, and a wide table kept current by response."""
