"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Documents are DataFrames with `doc_id` and `text` columns. Unless an operator documents otherwise:

- each row is evaluated on its full text, and null text is treated as empty;
- ids are only labels, so they may be null or duplicated, and duplicate rows produce duplicate results;
- other columns pass through unchanged, except that an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
