"""DataFrame-to-DataFrame operators over raw rows, staged filings and marts."""
