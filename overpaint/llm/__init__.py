"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

All operators process texts of any length without truncation and return an empty result for empty input. Unused columns
may have any name, but a column that shares its name with an output column is overwritten. Intermediate results go to
the session's shared checkpoint directory, and all sampling is hash-based, so task retries are deterministic.
Some operators scan their input twice, so it must return the same rows on each read, as a persisted table does.
"""
