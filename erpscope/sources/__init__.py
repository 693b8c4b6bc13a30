"""Readers of the order tables and the landed extract, and CSV export."""
