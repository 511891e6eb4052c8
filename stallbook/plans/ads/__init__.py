"""Advertising: campaigns, their statistics and their charges."""
