"""Prepare text corpora for language model training: filter, deduplicate, scan, mix and encode.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Null text is
treated as empty. Other columns are ignored or passed through regardless of their names, and empty
input produces empty output. `jobs` applies each operator to a folder of tables.
"""
