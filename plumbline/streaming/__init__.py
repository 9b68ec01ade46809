"""Structured Streaming jobs that read from landing directories.

Each call processes all available files and then stops. Checkpoints are kept in the output store,
so the next call, or a restart after a crash, resumes without data loss or duplicates.

Records may arrive arbitrarily late and must never be dropped, so no watermarks are used. State
holds one small entry per key, on disk in RocksDB.
"""
