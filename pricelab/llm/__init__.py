"""Preparation of large text collections: filters, near duplicates, extraction, search and packing."""
