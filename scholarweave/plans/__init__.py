"""Utilities for scalable query plans: materialization, iteration, skew handling and top-k."""
