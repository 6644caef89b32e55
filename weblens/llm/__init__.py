"""Operators that prepare text collected from the web as language-model training data.

Each module holds one operator on DataFrames and, where the operator has a
ready-made job over the stored tables, a function of ``(spark, tables_dir)``.
The stored tables are ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text), each one
Parquet table ``<tables_dir>/<name>.parquet``.
"""
