"""Operators that prepare training text: filtering, deduplication, mixing, scoring and tokenising of documents.

Each module takes and returns DataFrames; :mod:`tessera.llm.queries` applies them to a folder of tables.
"""
