"""Text cleaning and classification helpers shared by the layout and extraction models."""

import re

STRICT_HEADING_PATTERN = re.compile(
    r"(?i)\s*QUEST[ÃA]O\s+(DISCURSIVA\s+)?([0-9]{1,2})(?!\d)(?![A-Za-zÀ-ú]{4})"
)
OCR_HEADING_PATTERN = re.compile(
    r"(?i)\s*QUEST[ÃA0]O\s*(DISCURSIVA\s*)?([0-9OSIL|B]{1,3})(?![0-9A-Za-zÀ-ú])"
)


def normalize_whitespace(text):
    return " ".join(text.split())


def rejoin_split_ligatures(text):
    """Rejoin words split after a ligature, removing one whitespace character at a time."""
    expanded = text.translate({0x019F: "ti", 0x01A9: "tt"})
    text = "".join(c for c in expanded if c >= " " or c in "\t\n\r")
    while gap := re.search(r"(?:fi|fl|tt|ff|\w(?:ti|tí|fí))(\s)[a-zà-ú]", text):
        text = text[: gap.start(1)] + text[gap.end(1) :]
    return text


def repair_ligatures(line):
    line = line.translate({0x09: " ", 0xAD: None, 0x019F: "ti"})
    line = re.sub(r"(?i)(VALID\s*EX\w?M\s*\d{0,4}|E[XK]AME\s*20\d\d)+", "", line)
    return rejoin_split_ligatures(
        line.translate(dict(enumerate(["ff", "fi", "fl", "ffi", "ffl"], 0xFB00)))
    )


def is_illegible(text):
    code_points = [ord(c) for c in text if c not in "ƟƩ"]
    garbled_chars = [
        code for code in code_points if 0x180 <= code <= 0x36F or 0x3E2 <= code <= 0x3FF
    ]
    letters = [code for code in code_points if chr(code).isalpha()]
    unexpected_letters = [code for code in letters if code > 0x17F]
    return len(garbled_chars) >= 15 or (
        len(letters) >= 40 and 100 * len(unexpected_letters) > 15 * len(letters)
    )


def is_draft(text):
    return len(text) < 400 and "RASCUNHO" in re.findall(r"\w+", text.upper())


def is_noise(line, header):
    content = line.strip().lower()
    boilerplate = re.fullmatch(r"|\*r\d+\*|[áa]rea livre|rascunho|\d{1,3}", content)
    return bool(boilerplate) or content == (header or "").lower()
