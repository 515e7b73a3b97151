"""Preparing text corpora for language-model training: deduplication, quality,
mixing, tokenizing, archives, search and chat formatting, each as a Spark job."""
