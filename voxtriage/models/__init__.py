"""Classifier data structures and distributed training routines."""
