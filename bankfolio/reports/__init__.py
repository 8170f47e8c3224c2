"""Analytical reports on customers, balances and countries."""
