"""Sequential pure-Python reference implementations used to verify the parallel readers."""

import re
from collections.abc import Iterator

_FIELD_PATTERN = r'"(?:[^"]|"")*+"|[^",\r\n]*'


def read_register(text: str) -> Iterator[tuple]:
    """Yield the expected `recover_register` rows for CSV with the standard eight-column header."""
    lines = re.findall(r"([^\r\n]*)(\r\n|\r|\n)", text)
    start = 1
    while start < len(lines):
        end = start
        quote_count = lines[start][0].count('"')
        while quote_count % 2 and end + 1 < len(lines):
            end += 1
            quote_count += lines[end][0].count('"')
        record = "".join(map("".join, lines[start:end])) + lines[end][0]
        if re.fullmatch(f"(?:(?:{_FIELD_PATTERN}),){{8}}", f"{record},"):
            taxon_id, *values = map(
                _value, re.findall(f"({_FIELD_PATTERN}),", f"{record},")
            )
            is_bigint = (
                re.fullmatch("[+-]?[0-9]+", taxon_id or "")
                and -(2**63) <= int(taxon_id) < 2**63
            )
            yield start + 1, end + 1, "record", (
                int(taxon_id) if is_bigint else None
            ), *values, None
            start = end + 1
        else:
            yield start + 1, start + 1, "quarantined", *[None] * 8, lines[start][0]
            start += 1


def decode_line(raw: bytes, encoding: str) -> tuple:
    """Return a line's expected `transcode_files` columns, starting at the declared encoding."""
    try:
        return encoding, len(raw), "decoded", raw.decode(encoding), None
    except UnicodeDecodeError:
        return encoding, len(raw), "quarantined", None, raw.hex().upper()


def _value(field: str) -> str | None:
    text = (
        (field[1:-1] if field.startswith('"') else field).strip(" ").replace('""', '"')
    )
    return None if text == "null" else text
