"""Operations on text corpora: scoring, deduplication, private data, tokens, packing and sharding.

Every operator takes DataFrames and column names; ``queries`` applies each to a documents table.
Nothing else in the library imports this package.
"""
