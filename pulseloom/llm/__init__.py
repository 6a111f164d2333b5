"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. `rows` documents how the operators handle null
ids, duplicate rows and column name collisions; `queries` applies them to a directory of tables.
"""
