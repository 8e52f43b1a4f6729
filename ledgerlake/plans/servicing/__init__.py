"""Servicing jobs, with reference SQL that defines their expected output."""
