"""Jobs that prepare documents for training language models: tokens, duplicates, filters, search, files."""
