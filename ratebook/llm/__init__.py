"""Text-corpus operators for preparing language-model training data.

Each module holds one operator that takes DataFrames and returns a DataFrame;
``queries`` applies them to the tables of a folder. Documents have ``doc_id``
and ``text``; other columns pass through or are ignored.
"""
