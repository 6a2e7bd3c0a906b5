"""Prepare text corpora for language-model training: extraction, filtering, deduplication, formatting and packing.

This subpackage is optional. It uses the library's shared helpers, and nothing else in the library imports it.
"""
