"""Operators that turn a text corpus into language-model training data.

Each module holds one operator and the analyses that apply it to a folder of
Parquet tables (``documents``, ``pages``, ``benchmark``, ``embeddings``):
repeated passages, secret scanning, chat formatting, language identification,
vector search, clustering and compression, near-duplicate grouping, source
mixing, benchmark decontamination, byte-pair encoding, token storage and quality scoring.
"""
