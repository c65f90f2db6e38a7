"""Spark jobs for a haulage company's staff, fleet and freight data.

Integrity checks, typed loads, admission rules, reports and bulk changes, all
expressed as DataFrame plans so Catalyst and adaptive execution choose the
physical strategy.
"""
