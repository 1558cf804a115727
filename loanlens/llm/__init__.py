"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame and its text and id column names, and handle edge cases consistently:

* Null text is treated as an empty string, and text is never truncated.
* A null id is a valid id. It sorts last when ids are used to break ties.
* Output columns overwrite input columns of the same name. Other columns are unchanged.
* Empty input returns an empty result with the usual schema.
"""
