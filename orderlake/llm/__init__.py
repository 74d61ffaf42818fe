"""Corpus preparation for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``source``, ...) or of embeddings: quality rules with host verdicts, licence
notice scans, personal-data detection, removal of repeated passages, SimHash
near-duplicates, mixing of sources, shard placement, SentencePiece encoding,
token counts and nearest-neighbour search.  ``queries`` applies them to a
folder of tables.
"""
