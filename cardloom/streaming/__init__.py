"""Structured Streaming jobs over Parquet or CSV files that arrive in a source folder.

A job processes all available files and returns its stored result. Rerunning it with the same
``output_dir`` resumes from the checkpoint; setting ``every_seconds`` keeps it running at that
trigger interval. ``files_per_batch`` limits the size of a micro-batch.

Source data and labels can arrive months late, so no job drops rows at a watermark. State is kept
in tables alongside the output, and each micro-batch updates them in one atomic load.
"""
