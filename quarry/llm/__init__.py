"""Operators that turn raw web text into language-model training data.

Extraction, quality rules, language identification, near-duplicate removal, secret
scans, scoring, tokenisation and sequence packing.  Every operator takes DataFrames
and column names; :mod:`quarry.llm.queries` applies them to a folder of tables.
"""
