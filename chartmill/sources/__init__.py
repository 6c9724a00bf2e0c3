"""Readers and writers: delimited text, JSON documents, SAS transport files and relational databases."""
