"""Tests for the library. Sample tables are read from the folder specified by TEST_DATA_DIR."""
