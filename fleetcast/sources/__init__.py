"""Readers and writers for telemetry feeds, raw text files, model tables and exports."""
