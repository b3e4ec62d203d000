"""Data sinks: the target table, the dead-letter table and the writer that routes rows between them."""
