"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames: quality rules, near-duplicate
and repeated-passage removal, tokenising, token storage, packing, web-archive
reading, nearest-neighbour search, chat formatting and domain scoring.
Nothing outside this package imports it.
"""
