"""Ingest requests and violations from feeds, landed pages or a remote source into tables."""
