"""Spark operators that turn raw text collections into training data.

Each module holds one operator: chat formatting, source mixing, URL rules,
near and exact duplicates, nearest neighbours, quality scores, WARC archives,
sequence packing and personal data.  ``queries`` applies them to whole tables.
"""
