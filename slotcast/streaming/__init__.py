"""Streaming jobs that process fetched ride pages and newly landed downloads."""
