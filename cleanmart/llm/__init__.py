"""Operators for preparing text corpora: fingerprints, encoding, filtering and deduplication.

Each module holds one operator, which takes and returns DataFrames and knows nothing of where tables
lie.  ``cleanmart.llm.jobs`` applies them to the tables of a folder.
"""
