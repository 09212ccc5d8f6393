"""Text corpus preparation for language model training: filtering, deduplication, mixing and token files.

Operators take *documents*: a DataFrame with an integer `doc_id` and a string `text`. They read only their documented
columns, so other columns may have any name. Nothing else in Tartan depends on this subpackage.
"""
