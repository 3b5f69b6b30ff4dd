"""Readers and writers at the edges: source tables, raw zone, cleansed and curated files,
high-water marks and warehouse tables."""
