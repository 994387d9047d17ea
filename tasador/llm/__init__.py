"""Operators that prepare training text for language models: tokenisation,
near-duplicate search, boilerplate removal, sharding, quality, mixing, chat
formatting, vector search and packing."""
