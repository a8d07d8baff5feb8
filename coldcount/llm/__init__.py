"""Text corpus preparation for language model training. See this package's `README.md` for usage.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, null text is treated as empty, text is never truncated, other columns are
ignored regardless of their names, and empty input produces an empty result.
"""
