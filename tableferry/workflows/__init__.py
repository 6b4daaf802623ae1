"""Multi-step workflows that combine operators with persisted state."""
