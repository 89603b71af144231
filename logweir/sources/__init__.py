"""Readers and writers for tables, JSON Lines files and Kafka topics."""
