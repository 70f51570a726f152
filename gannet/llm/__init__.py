"""Operators that prepare training text for language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the ``documents`` tables with production parameters.  ``words`` is the
vectorised word reader that the Python-backed operators share, and ``common``
holds the table helpers.
"""
