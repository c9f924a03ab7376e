"""Jobs that prepare training text for language models: cleaning, deduplication, tokens, packing, search."""
