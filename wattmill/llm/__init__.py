"""Clean, deduplicate, tokenize and pack text corpora for training language models.

The operators take a DataFrame of documents, with an integer ``doc_id`` and a ``text``, or of web
pages, with ``page_id``, ``url`` and ``html``. Other columns pass through, but an input column with
the same name as an output column is overwritten.
"""
