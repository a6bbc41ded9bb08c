"""Reading feeds and landed files, and storing published tables."""
