"""Tests for the carelake library."""
