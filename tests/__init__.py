"""Tests for gatelog."""
