"""Training corpus preparation: filtering, deduplication, decontamination, tokenization, sharding and search.

Operators take a DataFrame and return all of its rows with additional columns. Input columns with the same name as an
output column are overwritten; all others pass through unchanged. Nothing else in the library depends on this package.
"""
