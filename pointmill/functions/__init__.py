"""Product rules as `Column -> Column` functions, made of built-in expressions only.

Rules expect codes in their normal spelling: upper case, without trailing spaces.
"""
