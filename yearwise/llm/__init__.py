"""Prepare text corpora for language model training: deduplicate, score, filter and mix.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Its
docstring describes how it handles nulls and duplicate rows. Other columns never affect the result:
they are either ignored or passed through, and are overwritten if they share a name with an output
column. Text is never truncated, so task memory scales with the longest document.
"""
