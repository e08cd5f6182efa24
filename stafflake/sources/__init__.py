"""Readers for the HR sources (CSV exports, the JSON feed, its endpoints) and for the lake."""
