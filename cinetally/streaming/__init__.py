"""Structured Streaming jobs over a landing folder of delivered line files.

A landing folder receives one Parquet file per delivered text file, with the
``(path, line_no, line)`` columns of the line tables. Streams read it file by file in
arrival order; each job keeps its progress and state in a checkpoint folder, so a
stopped job resumes where it stopped and never counts a file twice.
"""
