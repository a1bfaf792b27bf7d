"""Column-level building blocks: text cleaning, tokenising and numeric helpers."""
