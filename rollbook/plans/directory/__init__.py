"""Sync student accounts in the identity directory with the roster."""
