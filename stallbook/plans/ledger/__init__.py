"""The settlement ledger: line-level marketplace payments and charges."""
