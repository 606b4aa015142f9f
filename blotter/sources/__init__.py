"""Readers for the Parquet tables and landed text files; report writers and versioned outputs."""
