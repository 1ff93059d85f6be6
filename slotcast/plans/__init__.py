"""Batch jobs that read and write stored tables and are safe to rerun after an interruption."""
