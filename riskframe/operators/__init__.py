"""DataFrame -> DataFrame operators. Column names are arguments; credit names live in plans."""
