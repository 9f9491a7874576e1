"""Tests for the warehouse, its jobs and its operators."""
