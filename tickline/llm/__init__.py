"""Preparation of text corpora for training language models: filters, scores,
duplicate removal, pseudonyms, tokenization and text extraction from pages.

Every operator takes DataFrames and returns one; ``tickline.llm.queries`` binds
them to exported tables with production parameters.  Rules all of them share:
a null text is an empty text, repeated rows are separate rows, an empty table
gives an empty result, and an input column named like a result column is
replaced by the result."""
