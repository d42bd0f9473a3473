"""Table dependencies and the two execution modes: materialized or computed on the fly."""
