"""Text corpus preparation for language model training.

This subpackage is optional: it uses the library's general helpers, and nothing else imports it.
"""
