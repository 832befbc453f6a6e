"""Preparing text for training language models: filtering, de-duplication, tokens and chat rendering."""
