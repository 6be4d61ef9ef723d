"""Readers and writers for the input tables and the lake's layers and reports."""
