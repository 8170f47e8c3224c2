"""Customer documents and country risk scoring for a bank's feeds, on PySpark."""
