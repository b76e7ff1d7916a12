"""Operators for preparing language-model training data: filtering, de-duplication,
tokenization and formatting of large text collections.  Nothing outside this
subpackage imports it."""
