"""Continuous and incremental versions of the loading and cleaning jobs."""
