"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Each operator has its own module;
`queries` applies them to a directory of tables.
"""
