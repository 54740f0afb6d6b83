"""Readers and writers. Paths can use any storage Spark supports, such as a local directory or an object store."""
