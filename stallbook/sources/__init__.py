"""Readers for stored tables, landed API pages, manually maintained spreadsheets and relational databases."""
