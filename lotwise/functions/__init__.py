"""Row-level utilities: column expressions and the HTML parser."""
