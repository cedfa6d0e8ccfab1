"""Readers and writers: report tables, JSON payloads, headers, ledgers and exports."""
