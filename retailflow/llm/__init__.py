"""Preparing product text for language-model training.

Each module holds one operator on DataFrames of texts and the job that
applies it to a folder of tables: language identification, toxicity scoring,
line-based cleaning, web address filtering, near-duplicate classes, test-set
decontamination, chat formatting, token counting, sequence packing and
compressed token files. Nothing outside this package imports it.
"""
