"""Tests for the corpus operators. All text, credentials and insults in them are synthetic."""
