"""Batch jobs. Each reads from and writes to a `Lake`, and can be rerun without creating duplicate rows."""
