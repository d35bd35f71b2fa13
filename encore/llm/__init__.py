"""Preparing text for language-model training: filtering, deduplication, scanning, packing and sharding of documents."""
