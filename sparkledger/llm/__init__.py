"""Preparing text for training language models, as Spark jobs.

Language identification, near-duplicate detection, passage removal, benchmark
decontamination, quality sampling, URL filtering, sharding, packing and
token files.  Each module holds one operator; ``jobs`` binds them to a folder
of tables.
"""
