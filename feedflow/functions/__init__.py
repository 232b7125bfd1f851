"""Column expressions: decoding, timestamps, ids and display helpers."""
