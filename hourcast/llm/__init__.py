"""Operators that prepare a text corpus for training language models.

Input documents have an integer `doc_id` and a `text` column; some operators also read `source` or `lang`. Other
columns never affect an operator. Columns added by an operator overwrite input columns of the same name.

Nothing else in the library depends on this package.
"""
