"""DataFrame -> DataFrame operators of the scoring workflow."""
