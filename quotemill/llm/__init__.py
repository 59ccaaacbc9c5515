"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization and sharding.

A *documents* table has an integer `doc_id` column and a `text` column. Ids are expected to be unique, but every
operator documents how it handles null and duplicate ids. Nothing else in the library depends on this package.
"""
