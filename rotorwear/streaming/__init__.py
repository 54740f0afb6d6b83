"""Structured Streaming jobs that incrementally update a table as Parquet files arrive.

Readings can arrive years late and must still be processed, so no job drops rows behind a watermark. State
that scales with the output is held in Spark's state store. State that scales with the input is held in a
table in shared storage instead, from which each micro-batch reads only the affected time ranges.
"""
