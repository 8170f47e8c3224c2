"""Column expressions for text, addresses, balances and CSV lines. All of them run in the JVM."""
