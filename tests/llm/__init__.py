"""Tests for the crawl preprocessing operators. All texts and addresses are synthetic."""
