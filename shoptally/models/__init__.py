"""Models trained on the event log and the run ledger."""
