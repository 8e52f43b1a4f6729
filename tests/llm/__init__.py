"""Tests for the corpus operators. All texts, addresses and conversations are synthetic."""
