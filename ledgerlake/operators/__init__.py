"""Generic DataFrame operators with no lending-specific logic."""
