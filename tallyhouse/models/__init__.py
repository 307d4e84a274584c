"""Models trained on the ledger and the error log."""
