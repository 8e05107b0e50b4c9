"""Text preprocessing for LLM training: extract, filter, deduplicate, score, mix and pack.

Nothing else in the library depends on this subpackage. ``queries`` applies each operator to its
table; the other modules define the operators, which accept any DataFrame with the required columns.
"""
