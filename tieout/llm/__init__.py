"""Operators that prepare text corpora for training language models.

Documents are rows with `doc_id` (an integer) and `text`; pages have `page_id`, `url` and `html`.
Operators read only their documented columns, so other columns may have any name. Nothing else in
the library depends on this package.
"""
