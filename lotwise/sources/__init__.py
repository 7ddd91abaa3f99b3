"""Readers for the raw feeds and writers for warehouse tables."""
