"""Natural language identification for commit messages, with or without labelled samples."""
