"""The reports, report requests and runnable jobs composed from the operators."""
