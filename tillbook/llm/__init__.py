"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they identify
documents. Null text is always treated as empty. Nothing else in tillbook imports this package.
"""
