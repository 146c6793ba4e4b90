"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id``, a ``text``, and for some operators a ``lang`` or a ``source``. Each
operator reads only the columns listed in its docstring, so extra columns have no effect regardless of their names.
Null text is treated as an empty string, text is always processed in full, and empty input produces empty output.

The rest of the library does not depend on this package.
"""
