"""Readers with explicit schemas, the versioned table store and sinks."""
