"""Operators that turn raw documents into language-model training data. Nothing else in the library imports them.

Documents have ``doc_id`` and ``text`` columns. Operators that return documents pass any other columns through, but
overwrite an input column that has the same name as an output column.
"""
