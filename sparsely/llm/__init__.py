"""Operators for preparing text corpora: near duplicates, mixing, fingerprints,
decontamination, conversations, languages, licences, shards, quality and URLs.

Each module holds one operator with its own general interface. ``jobs`` applies
the operators to a folder of Parquet tables.
"""
