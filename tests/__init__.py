"""Tests for blockflow."""
