"""Resolve addresses to property accounts and maintain the lookup cache."""
