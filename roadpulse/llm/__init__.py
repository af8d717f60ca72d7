"""Operators for preparing language-model training text on Spark.

Each module holds one operator over a DataFrame of texts, pages, conversations
or vectors; ``jobs`` applies them to the stored tables. Nothing outside this
subpackage imports it.
"""
