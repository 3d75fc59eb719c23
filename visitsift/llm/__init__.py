"""Prepare text for training language models: filter, deduplicate, decontaminate, score, format, tokenise and shard.

Operators take DataFrames with a BIGINT ``doc_id`` and a STRING ``text``. Unless documented otherwise, null text is
treated as empty, each input row produces one output row, other columns pass through, and output columns overwrite
existing columns of the same name. Nothing else in the library depends on this package.
"""
