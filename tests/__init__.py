"""Tests for the library. All patient IDs, reports and files are synthetic."""
