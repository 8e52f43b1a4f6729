"""Transform the origination system's nested extracts into cleaned loan and borrower tables."""
