"""Text preparation for language-model training: filtering, deduplication, mixing and token output.

Operators take DataFrames. Documents require an integer ``doc_id`` and a ``text`` column; embeddings require
``vec_id`` and ``embedding``. Other columns pass through, and a result column replaces an input column of the
same name. Nothing else in the library depends on this subpackage.
"""
