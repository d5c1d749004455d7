"""Readers and writers: snapshot tables, event logs, log archives, exports."""
