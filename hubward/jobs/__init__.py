"""Batch jobs that read files, persist their results and can be rerun after an interruption."""
