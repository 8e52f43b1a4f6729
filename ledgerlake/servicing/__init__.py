"""Loan servicing: amounts due, payments received, and the resulting loan state."""
