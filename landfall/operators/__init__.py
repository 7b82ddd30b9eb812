"""Generic DataFrame operators with no domain-specific logic."""
