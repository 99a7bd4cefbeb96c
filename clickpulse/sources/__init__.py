"""Readers for the landed tables and parsers that turn raw text into typed rows."""
