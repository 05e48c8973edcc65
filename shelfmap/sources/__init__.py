"""Readers and writers for the formats delivered data arrives in."""
