"""Readers and writers: table folders, CSV export lines, ledgers, run logs and stored parameters."""
