"""Readers for the lender's exports, and storage for tables and records persisted across runs."""
