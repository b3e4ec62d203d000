"""Job data persisted in shared storage: file claims, cross-batch state and intermediate results."""
