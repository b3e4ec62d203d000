"""File and record sources: landing folders, upload logs and stored tables."""
