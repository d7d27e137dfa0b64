"""Readers and writers: the store, table exports, saved responses, databases and topics."""
