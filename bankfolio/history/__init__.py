"""Incremental table updates and historical queries based on the change logs."""
