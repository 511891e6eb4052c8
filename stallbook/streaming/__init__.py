"""Streaming jobs that update tables incrementally as files arrive.

Corrections arrive weeks late, so none of these streams use a watermark. Unbounded history is stored in
Parquet rather than in the state store. Spark may replay a micro-batch after a restart, so every batch
function is idempotent.
"""
