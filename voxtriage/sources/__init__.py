"""Readers and writers for input tables, CSV uploads, JSON requests, saved models and job outputs."""
