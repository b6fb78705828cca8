"""Batch jobs. Each takes storage paths, writes tables, and is safe to rerun after an interruption at any point."""
