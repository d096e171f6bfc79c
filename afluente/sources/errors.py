"""Per-file errors that jobs record instead of failing."""


class UnreadableFile(ValueError):
    """The file is missing, corrupt, in an unsupported format, or has no header."""
