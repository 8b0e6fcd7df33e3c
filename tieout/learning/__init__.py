"""Models trained on reconciliation history to prioritize rows for manual review."""
