"""Iterative graph algorithms over postings and tools."""
