"""Batch jobs that compose operators into pipelines that read from and write to a store."""
