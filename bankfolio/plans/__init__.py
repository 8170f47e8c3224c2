"""Batch jobs that build, persist and score customer documents from flat feeds."""
