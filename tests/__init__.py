"""Tests for the tenura package."""
