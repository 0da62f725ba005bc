"""Readers and writers: CSV exports, JSON documents, lake zones and the search-index sink."""
