"""Generic DataFrame operators with no ledger- or bank-specific logic."""
