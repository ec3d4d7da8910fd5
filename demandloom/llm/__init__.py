"""Text corpus and embedding preprocessing for language model training.

The operators take DataFrames of documents (``doc_id``, ``text``, ``lang``, ``source``), vectors (``vec_id``,
``embedding``) or pages (``url``). The rest of the library does not depend on this package.
"""
