"""Readers for tables, text lines, message feeds, sockets, sequences and JDBC."""
