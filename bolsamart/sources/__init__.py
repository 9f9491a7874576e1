"""Readers for raw inputs: landed tables, HTML pages, JSON quote payloads and CSV sheets."""
