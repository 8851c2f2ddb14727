"""Logical plans: the decision-support queries, their variants and the reports."""
