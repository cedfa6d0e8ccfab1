"""Preparing text corpora for language-model training: WARC archives, main-text extraction,
tokenization, language and quality labels, deduplication and source mixing."""
