"""Analyst reports and downstream exports built on the company, partner and gold tables."""
