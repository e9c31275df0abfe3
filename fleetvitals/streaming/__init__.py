"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in a folder.

Data that arrives months late must still be processed, so no job uses a watermark. State is kept on
disk, either appended to a table or in the state store, so a micro-batch's cost scales with its size.
Batch processing is idempotent, so a job that is interrupted at any point resumes from its
checkpoint without data loss or duplicates.
"""
