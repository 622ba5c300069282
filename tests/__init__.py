"""Tests for briefsmith. The TEST_DATA_DIR environment variable points to the sample tables."""
