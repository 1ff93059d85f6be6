"""Readers for input tables and files, and the persisted tables that pass data between jobs."""
