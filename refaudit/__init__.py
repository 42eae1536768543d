"""Referral-programme audit analytics on Spark."""
