"""Operators that prepare text, embeddings and web pages as training data.

Each operator reads only its documented columns and ignores all others, regardless of name.
Cross-row operators use the id as a key, following ``rows.deduplicate_by_key``; row-wise operators
return a result for every input row. ``queries`` applies all operators to the standard tables.
"""
