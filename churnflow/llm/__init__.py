"""Corpus preparation for language-model training: each module holds one operator.

The modules build on the library's general helpers; nothing else in the
library depends on them. ``queries`` applies them to stored tables.
"""
