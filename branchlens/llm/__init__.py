"""Preparing text corpora for training language models: deduplication, sharding,
mixing, language and quality labels, vector search, decontamination, secret scans
and token output.  Each module holds one operator over DataFrames; ``jobs`` applies
them to the stored tables."""
