"""Payment jobs and the reference SQL that defines their expected output."""
