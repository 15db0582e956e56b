"""Tests for the corpus operators. All texts, pages, hosts and chat turns here are synthetic."""
