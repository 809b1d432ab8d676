"""Structured Streaming jobs that incrementally process new files in the input tables.

Each job processes all available files and then stops. When rerun with the same `output_dir`, it
resumes from its checkpoint and reads only new files. No stream uses a watermark, because rows can
be entered months late and late data must not be dropped.
"""
