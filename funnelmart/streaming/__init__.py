"""Structured Streaming jobs that incrementally update tables as files arrive.

Events can arrive months late and must still be counted, so no watermark could safely evict state.
The jobs therefore keep state in Parquet tables, where each batch touches only some partitions,
rather than in a state store that would grow unbounded in executor memory.
"""
