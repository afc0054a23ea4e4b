"""Incremental versions of the jobs for exports that keep arriving."""
