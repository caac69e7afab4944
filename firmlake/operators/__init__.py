"""Generic DataFrame operators with no registry-specific logic."""
