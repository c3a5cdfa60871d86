"""Text preprocessing for language model training: filter, deduplicate, mix, pack and shard a corpus.

Operators take a DataFrame of documents with the columns ``doc_id`` (bigint) and ``text``. Unless documented
otherwise, an operator returns every input row with its output columns added. Other input columns pass through and may
have any name; on a name collision, the output column replaces the input column.

A *word* is a sequence of characters other than ASCII whitespace (space, and tab through carriage return).
"""
