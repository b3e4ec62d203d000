"""Read-only reports on uploads, claims, records and the loaded tables."""
