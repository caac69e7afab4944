"""Fuzzy name matching and entity resolution for partners."""
