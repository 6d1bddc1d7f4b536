"""Operators that prepare web-scale text for language-model training.

Language identification, exact and near deduplication, sharding, URL filters,
benchmark decontamination, secret and licence scans, BPE tokens and WARC archives.
Nothing else in the library imports this subpackage.
"""
