"""Reusable frame operators built from DataFrame primitives."""
