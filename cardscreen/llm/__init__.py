"""Preparation of text corpora for training language models: quality rules, near-copy and
repeat removal, secret and license scans, mixing, token counts, packing, vector search and a
count-based language model. Every operator takes and returns Spark DataFrames."""
