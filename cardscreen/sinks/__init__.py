"""Outputs: delimited lines and CSV files, JSON messages, topic rows,
redaction and console previews."""
