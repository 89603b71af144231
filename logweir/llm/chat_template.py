"""The ChatML template: `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.

Text is escaped by adding a backslash wherever `<` is followed by zero or more backslashes and a
`|`. This keeps control tokens out of the text and is fully reversible.
"""

import re
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape the text so that it contains no `<|` sequence."""
    return re.sub(r"<(\\*+)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Restore text that was escaped with `escape`."""
    return re.sub(r"<\\(\\*+)\|", r"<\1|", text)


def format_role_line(role: str) -> str:
    """Format the role that follows the start marker, percent-encoded to keep it on one line."""
    return quote(role) + "\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into the original role and text of each turn."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
