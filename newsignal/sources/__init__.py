"""Readers for the engine's inputs, always with explicit schemas."""
