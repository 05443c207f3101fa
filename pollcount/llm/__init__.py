"""Preparing text corpora for training language models.

Each module holds one operator on plain DataFrames: near-duplicate groups,
language-model scoring, quality rules, toxicity, packing, license and secret
scans, benchmark decontamination, main-text extraction and line dedup.
``queries`` has entry points that read a folder of Parquet tables.
"""
