"""Operators that prepare a text corpus for training language models.

Requires numpy, pyarrow, xxhash and tokenizers on the executors. Nothing else in the library
depends on this subpackage.
"""
