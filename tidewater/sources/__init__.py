"""Readers and writers: raw tables, spreadsheet and wide CSV exports, binary device dumps, vector tables."""
