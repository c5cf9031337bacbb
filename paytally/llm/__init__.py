"""Corpus preparation for language models, from web archives to token files.

``web`` extracts text from crawls, ``filters`` filters documents, ``dedup`` removes duplicates and
``tokens`` tokenizes text. Nothing else in the library depends on this package.
"""
