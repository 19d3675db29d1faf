"""Preparation of language-model training text on Spark: filters, de-duplication, secrets, packing and token files.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables with production settings. Nothing outside this package imports it.
"""
