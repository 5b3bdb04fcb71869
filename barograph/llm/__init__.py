"""Prepare text corpora for training language models: filter, deduplicate, redact and tokenize.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, all operators follow these rules:

- Each input row produces one output row, including duplicates and null or non-unique `doc_id`s.
- Null text is treated as an empty string. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns are passed through or ignored. Any that share an output column's name are replaced.
"""
