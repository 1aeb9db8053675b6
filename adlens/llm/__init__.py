"""Preparing large text collections for training language models."""
